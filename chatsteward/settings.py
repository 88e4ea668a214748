"""Site configuration: evaluation time, IDs, thresholds and feature flags."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, is_dataclass
from datetime import UTC, date, datetime
from typing import Any, get_args, get_origin, get_type_hints


@dataclass(frozen=True)
class Badge:
    """A configured badge.

    Awarded to `users` and members of `channel`, excluding `except_users` and members of `except_channel`.
    `label` is the Markdown shown on the profile and defaults to the badge name.
    """

    name: str
    label: str | None = None
    users: tuple[str, ...] = ()
    channel: str | None = None
    except_channel: str | None = None
    except_users: tuple[str, ...] = ()


@dataclass(frozen=True)
class Settings:
    """Parameters for all jobs. Jobs use `now` instead of the wall clock, so runs are reproducible."""

    now: datetime

    # Maintenance. Defaults to a dry run with the optional phases disabled.
    dry_run: bool = True
    enforce_policy: bool = False
    expire_system_messages: bool = False
    expire_marked_messages: bool = False
    placeholder_user: str | None = None
    house_bot: str | None = None
    managed_team: str | None = None
    unverified_days: int = 31
    idle_guest_days: int = 91
    idle_user_months: int = 48
    idle_channel_months: int = 12
    history_days: int = 31
    deleted_post_days: int = 14

    # File store.
    protected_prefixes: tuple[str, ...] = ("brand/", "plugins/")
    min_listed_files: int = 3

    # Statistics.
    cutoff: date = date(2020, 2, 15)
    report_team: str = ""
    report_min_posts: int = 3
    base_url: str = ""
    top_posts: int = 30
    top_post_months: int = 6
    daily_reports: tuple[str, ...] = ("channel_activity", "user_activity")
    weekly_reports: tuple[str, ...] = ("top_reacted_posts",)
    daily_channel: str = "daily"
    weekly_channel: str = "weekly"

    # Badges. Post-count badges are disabled unless a club is configured.
    club_team: str | None = None
    club_channel: str | None = None
    club_min_posts: int = 2000
    tiers: tuple[int, ...] = (
        1,
        10,
        50,
        100,
        200,
        500,
        1000,
        2000,
        5000,
        10000,
        20000,
        50000,
    )
    banned_users: tuple[str, ...] = ()
    ignored_users: tuple[str, ...] = ()
    bots: tuple[str, ...] = ()
    badges: tuple[Badge, ...] = ()

    def __post_init__(self) -> None:
        if self.now.tzinfo is None:
            raise ValueError("now needs a time zone")
        if self.enforce_policy and not self.placeholder_user:
            raise ValueError(
                "enforce_policy needs a placeholder_user to inherit posts and channels"
            )
        if len({badge.name for badge in self.badges}) < len(self.badges):
            raise ValueError("badge names must be distinct")

    @property
    def today(self) -> date:
        return self.now.astimezone(UTC).date()

    @property
    def has_club(self) -> bool:
        return bool(self.club_team and self.club_channel)

    def to_dict(self) -> dict[str, Any]:
        """Return a JSON-serializable dict that round-trips through `from_dict`."""
        return asdict(self) | {
            "now": self.now.isoformat(),
            "cutoff": self.cutoff.isoformat(),
        }

    @classmethod
    def from_dict(cls, values: Mapping[str, Any]) -> Settings:
        """Build settings from parsed TOML or JSON. Raises ValueError for unknown keys or values of the wrong type."""
        return _coerce_value(cls, values, "settings")


def _coerce_value(target_type: Any, value: Any, name: str) -> Any:
    """Validate a parsed `value` and coerce it to the annotated `target_type`."""
    if is_dataclass(target_type) and isinstance(value, Mapping):
        field_types = get_type_hints(target_type)
        if unknown_keys := value.keys() - field_types.keys():
            raise ValueError(
                f"unknown keys in {name}: {', '.join(sorted(unknown_keys))}"
            )
        return target_type(
            **{
                key: _coerce_value(field_types[key], item, key)
                for key, item in value.items()
            }
        )
    if get_origin(target_type) is tuple:
        if isinstance(value, list | tuple):
            return tuple(
                _coerce_value(get_args(target_type)[0], item, name) for item in value
            )
        raise ValueError(f"{name} must be a list, not {value!r}")
    if target_type in (date, datetime) and isinstance(value, str):
        return target_type.fromisoformat(value)
    if not isinstance(value, target_type):
        raise ValueError(
            f"{name} must be of type {getattr(target_type, '__name__', target_type)}, not {value!r}"
        )
    return value


# A fully configured example site with every phase enabled. Jobs use it as their default settings.
EXAMPLE_SITE = Settings(
    now=datetime(2025, 3, 10, tzinfo=UTC),
    dry_run=False,
    enforce_policy=True,
    expire_system_messages=True,
    expire_marked_messages=True,
    placeholder_user="placeholder000000000000000",
    house_bot="housebot000000000000000000",
    managed_team="managed0000000000000000000",
    report_team="campus",
    base_url="https://chat.example/",
    club_team="campus00000000000000000000",
    club_channel="club0000000000000000000000",
    banned_users=("banned00000000000000000000",),
    ignored_users=("ignored0000000000000000000",),
    bots=("housebot000000000000000000", "relaybot000000000000000000"),
    badges=(
        Badge("founder", users=("ignored0000000000000000000",)),
        Badge(
            "resident",
            channel="lobby000000000000000000000",
            except_users=("housebot000000000000000000", "relaybot000000000000000000"),
        ),
        Badge(
            "mentor",
            channel="mentors0000000000000000000",
            except_channel="alumni00000000000000000000",
        ),
        Badge("alumnus", channel="alumni00000000000000000000"),
        Badge("retired", users=("placeholder000000000000000",)),
    ),
)
