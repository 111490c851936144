"""Write files from tasks and read them by byte range, in a folder shared by all executors.

Folders are URIs that Arrow can open, such as ``hdfs://``, ``s3://`` or a mounted ``file://``.
"""

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

from coldlake.sources.listing import resolve_file_system


def write_file(folder: str, suffix: str, chunks: Iterable[bytes]) -> str:
    """Write chunks sequentially to a content-addressed file and return its name.

    The file is renamed from a temporary path only once complete, so a retried or speculative task
    never changes the bytes that another attempt's offsets refer to.
    """
    fs, path = resolve_file_system(folder)
    fs.create_dir(path)
    temp_path = f"{path}/.{uuid4().hex}.part"
    digest = blake2b(digest_size=16)
    with fs.open_output_stream(temp_path, compression=None) as file:
        for chunk in chunks:
            file.write(chunk)
            digest.update(chunk)
    filename = digest.hexdigest() + suffix
    fs.move(temp_path, f"{path}/{filename}")
    return filename


def read_file(folder: str, filename: str) -> bytes:
    fs, path = resolve_file_system(folder)
    with fs.open_input_file(f"{path}/{filename}") as file:
        return file.read()


def read_ranges(folder: str, ranges: Iterable[tuple[str, int, int]]) -> Iterator[bytes]:
    """Read each (filename, offset, length) range. Consecutive ranges in a file share one handle."""
    fs, path = resolve_file_system(folder)
    for filename, file_ranges in groupby(ranges, itemgetter(0)):
        with fs.open_input_file(f"{path}/{filename}") as file:
            yield from (
                file.read_at(length, offset) for _, offset, length in file_ranges
            )
