"""Shard file format and I/O for a tokenized corpus, usable by a trainer without Spark.

A shard contains only fixed-length sequences of little-endian token ids, in training order. A
sequence's file offset can be computed directly from its slot (its index in that order), so a
trainer only needs to checkpoint the next slot to resume.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs

from forecourt.llm.feistel import FeistelPermutation

MANIFEST_FILENAME = "manifest.json"

_URI = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?=/)(?://(?P<authority>[^/]*))?(?P<path>.*)"
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def shard_name(shard: int) -> str:
    return f"shard-{shard:06d}.bin"


def to_arrow_location(folder: str) -> str:
    """Convert a Spark path to an Arrow path or URI. Hadoop paths are never URL-encoded."""
    uri = _URI.fullmatch(folder)
    if not uri or uri["scheme"] == "file":
        return os.path.abspath(uri["path"] if uri else folder)
    scheme = _ARROW_SCHEMES.get(uri["scheme"], uri["scheme"])
    return f"{scheme}://{uri['authority'] or ''}{quote(uri['path'])}"


def _resolve_path(folder: str, name: str) -> tuple[fs.FileSystem, str]:
    filesystem, path = fs.FileSystem.from_uri(to_arrow_location(folder))
    return filesystem, f"{path}/{name}"


@contextmanager
def published(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a unique temp file and rename on success, so concurrent attempts do not conflict."""
    filesystem, path = _resolve_path(folder, name)
    _, temp_path = _resolve_path(folder, f".{name}.{uuid.uuid4().hex}")
    filesystem.create_dir(path.rpartition("/")[0])
    stream = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


@dataclass(frozen=True)
class Manifest:
    """Metadata for a shard directory. Written last, so it also serves as a completion marker."""

    tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_of_text: int
    key: int

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """Size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def order(self) -> FeistelPermutation:
        """Invertible permutation from a sequence's corpus index to its training slot."""
        return FeistelPermutation(self.sequences, self.key)

    def write(self, folder: str) -> None:
        with published(folder, MANIFEST_FILENAME) as stream:
            stream.write(json.dumps(asdict(self), indent=2).encode())

    @classmethod
    def read(cls, folder: str) -> Manifest:
        filesystem, path = _resolve_path(folder, MANIFEST_FILENAME)
        with filesystem.open_input_stream(path) as stream:
            return cls(**json.loads(stream.read()))


def read_sequences(
    folder: str, first_slot: int = 0, batch_size: int = 64
) -> Iterator[np.ndarray]:
    """Yield sequences starting at `first_slot`, as 2D arrays of up to `batch_size` rows."""
    manifest = Manifest.read(folder)
    if first_slot >= manifest.sequences:
        return
    first_shard, slot_offset = divmod(first_slot, manifest.shard_sequences)
    for shard in range(first_shard, manifest.shards):
        filesystem, path = _resolve_path(folder, shard_name(shard))
        with filesystem.open_input_file(path) as file:
            file.seek(slot_offset * manifest.stride if shard == first_shard else 0)
            while data := file.read(batch_size * manifest.stride):
                yield np.frombuffer(data, manifest.dtype).reshape(
                    -1, manifest.sequence_length
                )
