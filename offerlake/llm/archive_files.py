"""Files of gzip members that tasks write and read by byte range, on any file system that Arrow can open."""

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from urllib.parse import quote

from pyarrow import fs

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_MAX_OPEN_FILES = 32
_BUFFER_BYTES, _STEP_BYTES = 4 << 20, 16 << 10


def deflate(data: bytes) -> bytes:
    """One gzip member. It has no time stamp, so equal data gives equal bytes."""
    return zlib.compress(data, level=3, wbits=_GZIP_WBITS)


def inflate(member: bytes) -> bytes:
    """The data of a gzip member, whose checksum is verified."""
    return zlib.decompress(member, wbits=_GZIP_WBITS)


class Folder:
    """A task's access to the folder at a full URI."""

    def __init__(self, uri: str):
        self._store, self._path = fs.FileSystem.from_uri(
            quote(uri.replace("s3a://", "s3://", 1), safe=":/@")
        )
        self._open = lru_cache(_MAX_OPEN_FILES)(self._store.open_input_file)

    def write(self, parts: Iterable[bytes], suffix: str) -> str:
        """Store ``parts`` as one file, and return its name.

        The file gets that name, a hash of its content, only when it is complete. So a task that is run again
        overwrites nothing but an equal file, and one that is lost leaves at most a hidden ``.open`` file.
        """
        self._store.create_dir(self._path)
        unfinished = f"{self._path}/.{uuid.uuid4().hex}.open"
        digest = hashlib.sha1()
        with self._store.open_output_stream(unfinished) as stream:
            for part in parts:
                stream.write(part)
                digest.update(part)
        name = digest.hexdigest() + suffix
        self._store.move(unfinished, f"{self._path}/{name}")
        return name

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        """A range of a file's bytes, by default all of them."""
        file = self._open(f"{self._path}/{name}")
        return file.read_at(file.size() - offset if length is None else length, offset)

    def members(self, name: str) -> Iterator[tuple[int, int, bytes]]:
        """The offset, length and data of each gzip member of a file, of which one is in memory at a time."""
        with self._store.open_input_stream(
            f"{self._path}/{name}", None, _BUFFER_BYTES
        ) as stream:
            offset, unread = 0, b""
            while unread := unread or stream.read(_STEP_BYTES):
                inflater, parts, length = zlib.decompressobj(_GZIP_WBITS), [], 0
                while not inflater.eof:
                    if not (step := unread or stream.read(_STEP_BYTES)):
                        raise ValueError(
                            f"{name} breaks off in the record at byte {offset}"
                        )
                    parts.append(inflater.decompress(step))
                    unread = inflater.unused_data
                    length += len(step) - len(unread)
                yield offset, length, b"".join(parts)
                offset += length
