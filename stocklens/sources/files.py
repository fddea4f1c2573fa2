"""Files that tasks or the driver read and write themselves, on whatever file system a path names."""

from __future__ import annotations

import os

from pyarrow import fs


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path on it. A URI such as ``file:/data`` and a plain path name the same file."""
    if ":/" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), os.path.abspath(path)


def listed(folder: str) -> list[str]:
    """The names in a folder, in order; none if there is no such folder."""
    files, path = located(folder)
    return sorted(info.base_name for info in files.get_file_info(fs.FileSelector(path, allow_not_found=True)))


def is_file(path: str) -> bool:
    files, path = located(path)
    return files.get_file_info(path).type == fs.FileType.File


def write_file(path: str, data: bytes, attempt: int) -> None:
    """Write under a temporary name of this ``attempt``, then rename, so that readers see whole files only."""
    files, path = located(path)
    files.create_dir(os.path.dirname(path), recursive=True)
    staging = f"{path}.{attempt}.tmp"
    with files.open_output_stream(staging) as out:
        out.write(data)
    files.move(staging, path)


def remove_file(path: str) -> None:
    """Remove a file that the caller wrote."""
    if is_file(path):
        files, path = located(path)
        files.delete_file(path)
