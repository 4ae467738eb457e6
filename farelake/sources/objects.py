"""Binary file I/O for Python workers, which cannot access the JVM's Hadoop file systems."""

from __future__ import annotations

import hashlib
import posixpath
import re
import shutil
import urllib.request
import uuid
from collections.abc import Mapping
from functools import cache
from typing import BinaryIO

from pyarrow import fs

_CHUNK_BYTES = 8 * 1024 * 1024
_HTTP_TIMEOUT_SECONDS = 120
_LOCATION_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9]*):(//(?P<authority>[^/]*))?(?P<path>/.*)?", re.S
)

# Matches the Hadoop S3A connection and credential settings, both global and per-bucket.
S3_SETTINGS_PATTERN = (
    r"^fs\.s3a\.(bucket\..+\.)?(endpoint(\.region)?|access\.key|secret\.key|session\.token"
    r"|path\.style\.access|connection\.ssl\.enabled)$"
)


def is_http_url(location: str) -> bool:
    """Return whether a location is an HTTP(S) URL rather than a storage path."""
    return location.startswith(("http://", "https://"))


class ObjectStore:
    """Reads and writes files by fully qualified path, caching one connection per file system.

    `settings` are the session's matches for `S3_SETTINGS_PATTERN`, so tasks use Spark's store.
    """

    def __init__(self, settings: Mapping[str, str] | None = None) -> None:
        self._settings = settings or {}
        self._connect = cache(self._file_system)

    def open(self, location: str) -> BinaryIO:
        """Open a file or HTTP URL as a binary stream. Raises on an HTTP error status."""
        if is_http_url(location):
            return urllib.request.urlopen(location, timeout=_HTTP_TIMEOUT_SECONDS)
        file_system, path = self._locate(location)
        return file_system.open_input_stream(path, compression=None)

    def read(self, location: str) -> bytes:
        """Read an entire file as bytes."""
        with self.open(location) as stream:
            return stream.read()

    def put(self, location: str, content: BinaryIO) -> None:
        """Write a file, replacing any existing one only after the write completes.

        This keeps the write idempotent under task retries and speculative execution.
        """
        file_system, path = self._locate(location)
        folder = posixpath.dirname(path)
        temp_path = posixpath.join(folder, f".{uuid.uuid4().hex}.tmp")
        file_system.create_dir(folder)
        with file_system.open_output_stream(temp_path, compression=None) as sink:
            shutil.copyfileobj(content, sink, _CHUNK_BYTES)
        # A dropped connection ends an HTTP response silently; `length` is the unread Content-Length.
        if getattr(content, "length", None):
            raise OSError(f"the download for {location} was cut off")
        file_system.move(temp_path, path)

    def describe(self, location: str) -> tuple[int, str]:
        """Return the size and SHA-256 checksum of a stored file."""
        size, digest = 0, hashlib.sha256()
        with self.open(location) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                size += len(chunk)
                digest.update(chunk)
        return size, digest.hexdigest()

    def _locate(self, location: str) -> tuple[fs.FileSystem, str]:
        parts = _LOCATION_PATTERN.fullmatch(location)
        if parts is None:
            raise ValueError(f"not a fully qualified path: {location}")
        file_system, bucket = self._connect(parts["scheme"], parts["authority"] or "")
        return file_system, bucket.rstrip("/") + (parts["path"] or "")

    def _file_system(self, scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
        def get_setting(name: str) -> str | None:
            global_value = self._settings.get(f"fs.s3a.{name}")
            return (
                self._settings.get(f"fs.s3a.bucket.{authority}.{name}", global_value)
                or None
            )

        if scheme not in ("s3", "s3a"):
            return fs.FileSystem.from_uri(f"{scheme}://{authority}/")
        endpoint = get_setting("endpoint")
        region = get_setting("endpoint.region")
        file_system = fs.S3FileSystem(
            access_key=get_setting("access.key"),
            secret_key=get_setting("secret.key"),
            session_token=get_setting("session.token"),
            region=region if region or endpoint else fs.resolve_s3_region(authority),
            endpoint_override=endpoint,
            scheme=(
                "http" if get_setting("connection.ssl.enabled") == "false" else "https"
            ),
            force_virtual_addressing=get_setting("path.style.access") != "true",
        )
        return file_system, authority
