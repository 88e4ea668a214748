import json
import tomllib
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from chatsteward import cli
from chatsteward.definitions import list_defined_jobs
from chatsteward.settings import EXAMPLE_SITE, Settings
from chatsteward.sources.store import Store
from tests.support import column, get_file_mtimes

CONFIG_PATH = Path(__file__).parents[1] / "examples/site.toml"


def test_example_config_matches_example_site():
    config = tomllib.loads(CONFIG_PATH.read_text()) | {"now": "2025-03-10T00:00Z"}
    assert Settings.from_dict(config) == replace(EXAMPLE_SITE, dry_run=True)


def test_settings_round_trip_through_json():
    assert (
        Settings.from_dict(json.loads(json.dumps(EXAMPLE_SITE.to_dict())))
        == EXAMPLE_SITE
    )


def test_settings_have_safe_defaults_and_reject_invalid_values():
    defaults = Settings(now=EXAMPLE_SITE.now)
    assert defaults.dry_run and not defaults.enforce_policy
    with pytest.raises(ValueError, match="time zone"):
        Settings(now=datetime(2025, 3, 10))
    with pytest.raises(ValueError, match="placeholder"):
        replace(defaults, enforce_policy=True)


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("dryrun = false", "unknown keys in settings: dryrun"),
        ('dry_run = "false"', "dry_run must be of type bool"),
        ('protected_prefixes = "brand/"', "protected_prefixes must be a list"),
        ('badges = [{name = "founder", users = "ann"}]', "users must be a list"),
    ],
)
def test_invalid_config_exits_with_descriptive_error(tmp_path, capsys, line, complaint):
    (tmp_path / "site.toml").write_text(line)
    with pytest.raises(SystemExit):
        cli.main(
            [
                "channel_activity",
                "--source",
                "unused",
                "--config",
                str(tmp_path / "site.toml"),
            ]
        )
    assert complaint in capsys.readouterr().err


def test_every_job_has_a_command():
    assert set(list_defined_jobs()) <= set(cli.jobs())


def test_job_publishes_only_when_dry_run_is_disabled(spark, export, target, capsys):
    source = export(posts=[dict(id="kept"), dict(id="purged", deleteat=1)])
    command = [
        "deleted_post_purge",
        "--source",
        source,
        "--target",
        target,
        "--config",
        str(CONFIG_PATH),
    ]
    cli.main(command)
    assert "purged" in capsys.readouterr().out and get_file_mtimes(target) == {}
    cli.main([*command, "--no-dry-run", "--now", "2025-03-10T00:00Z"])
    assert column(Store(spark, target).read("posts"), "id") == ["kept"]
