"""Read complete lines of text from any byte offset in a file, using the file's encoding."""

import codecs
import math
from dataclasses import dataclass
from typing import BinaryIO


@dataclass(frozen=True)
class TextDecoder:
    """Decodes a folder's files to text, stripping any leading byte-order mark (BOM).

    Attributes:
        encoding: A Python codec name. UTF-16 and UTF-32 take their byte order from the BOM
            and default to little-endian.
        strict: Whether malformed bytes fail the file, which helps detect a wrong `encoding`. Otherwise
            they are replaced with U+FFFD.
    """

    encoding: str = "UTF-8"
    strict: bool = False

    def __post_init__(self) -> None:
        if b"\n" not in "\n".encode(self.encoding):
            raise ValueError(f"Lines cannot be found in the encoding {self.encoding}")

    def read_lines(
        self,
        stream: BinaryIO,
        start: int,
        end: int,
        skip_lines: int = 0,
        extra_lines: int = 0,
    ) -> str:
        """Read the lines that start in a byte range, skipping the first `skip_lines` and adding `extra_lines` more."""
        stream.seek(0)
        codec, bom_length = self._codec_and_mark(stream.read(4))
        newline = "\n".encode(codec)
        stream.seek(max(bom_length, (start - 1) // len(newline) * len(newline)))
        if start > bom_length:
            _read_line(stream, newline, give_up_at=end)
        for _ in range(skip_lines):
            _read_line(stream, newline)
        n_bytes = max(0, end - stream.tell())
        data = stream.read(n_bytes + -n_bytes % len(newline))
        n_partial_lines = bool(data) and not data.endswith(newline)
        data += b"".join(
            _read_line(stream, newline) for _ in range(n_partial_lines + extra_lines)
        )
        return data.decode(codec, "strict" if self.strict else "replace")

    def _codec_and_mark(self, first_bytes: bytes) -> tuple[str, int]:
        name = codecs.lookup(self.encoding).name.removesuffix("-sig")
        variants = (
            [f"{name}-le", f"{name}-be"] if name in ("utf-16", "utf-32") else [name]
        )
        for codec in variants:
            if first_bytes.startswith(bom := "\ufeff".encode(codec, "ignore")):
                return codec, len(bom)
        return variants[0], 0


def _read_line(stream: BinaryIO, newline: bytes, give_up_at: float = math.inf) -> bytes:
    """Read through the next `newline`. In UTF-16 and UTF-32, the newline byte can occur inside other characters."""
    chunks = [b""]
    while (
        not chunks[-1].endswith(newline)
        and (remaining_bytes := give_up_at - stream.tell()) > 0
    ):
        if not (chunk := stream.readline(min(remaining_bytes, 1 << 20))):
            break
        chunks.append(chunk + stream.read(-len(chunk) % len(newline)))
    return b"".join(chunks)
