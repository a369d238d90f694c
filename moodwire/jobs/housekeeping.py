"""Find stale folders from previous runs. Each run deletes only its own, so these need manual cleanup."""

from collections.abc import Iterator

from moodwire.sources.storage import REPLACED_FOLDER, Folder

_VERSIONS = "version-*"


def superseded_folders(folder: Folder) -> Iterator[Folder]:
    """Yield the folders at or below a job's output that readers no longer need.

    These are outputs replaced by a rerun, files removed from a table by retention, and all but
    the latest version of each table or table slice.
    """
    yield from (
        Folder(folder.spark, path) for path in folder.find(f"{REPLACED_FOLDER}/*")
    )
    if versions := folder.find(_VERSIONS):
        yield from (
            Folder(folder.spark, path) for path in _old_versions(folder, versions)
        )
        return
    for child in folder.subfolders():
        if not child.name.startswith(("_", ".", "batch-")) and "=" not in child.name:
            yield from superseded_folders(child)


def _old_versions(table_folder: Folder, versions: list[str]) -> Iterator[str]:
    slices = [
        path.rpartition("/") for path in table_folder.find(f"{_VERSIONS}/slice=*")
    ]
    latest = {name: version for version, _, name in slices}
    in_use = {versions[-1], *latest.values()}
    yield from (version for version in versions if version not in in_use)
    yield from (
        f"{version}/{name}"
        for version, _, name in slices
        if version in in_use and latest[name] != version
    )
