WITH $held_files
SELECT id, path, thumbnailpath, previewpath FROM fileinfo ANTI JOIN held_files ON fileid = id
