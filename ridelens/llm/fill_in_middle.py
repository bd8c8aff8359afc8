"""Fill-in-the-middle training examples, cut from texts kept as seekable compressed frames.

A text is stored as independent zstandard frames that end where a unit (a word with the white
space before it) ends, each with the number of units and characters up to its end.  To cut a text
at a unit, only the frame around the cut is opened; all others move to their new place as they
are.  The rearranged text is again a list of frames, so digests and the way back to the original
read one frame at a time, however long the text is.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from ridelens.llm.text import read_corpus

FRAME_CHARS = 65_536
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
UNIT_END = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D])")
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 42
# Percent of texts that are rearranged, and of those the percent that start with the suffix.
REARRANGED = 50
SUFFIX_FIRST = 80

FRAMES = "doc_id long, reserved boolean, frames array<binary>, units array<long>, chars array<long>"
EXAMPLES = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output array<binary>"
DIGESTS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"

_pack = zstandard.ZstdCompressor(level=3).compress
_unpack = zstandard.ZstdDecompressor().decompress


def pack(text: str) -> bytes:
    return _pack(text.encode())


def unpack(frame: bytes) -> str:
    return _unpack(frame).decode()


MARKERS = {PREFIX: pack(PREFIX), SUFFIX: pack(SUFFIX), MIDDLE: pack(MIDDLE)}


def to_frames(text: str, size: int = FRAME_CHARS) -> tuple[list[bytes], list[int], list[int]]:
    """Frames of about ``size`` characters, and the units and characters up to the end of each."""
    frames, units, chars, start = [], [0], [0], 0
    while start < len(text):
        found = UNIT_END.search(text, start + size - 1)
        end = found.end() if found else len(text)
        piece = text[start:end]
        frames.append(pack(piece))
        units.append(units[-1] + len(UNIT.findall(piece)))
        chars.append(end)
        start = end
    return frames, units[1:], chars[1:]


class StoredText:
    """A text in frames; opens only those that a cut goes through."""

    def __init__(self, frames: list[bytes], units: list[int], chars: list[int]):
        self.frames, self.units, self.chars, self.opened = frames, units, chars, {}

    def place(self, unit: int) -> tuple[int, int]:
        """Frame and character within it where ``unit`` units have ended."""
        at = bisect_left(self.units, unit)
        before = self.units[at - 1] if at else 0
        if unit == before:
            return at, 0
        if unit == self.units[at]:
            return at + 1, 0
        if at not in self.opened:
            self.opened[at] = unpack(self.frames[at])
        return at, next(islice(UNIT.finditer(self.opened[at]), unit - before - 1, None)).end()

    def offset(self, place: tuple[int, int]) -> int:
        """Characters before ``place``."""
        return (self.chars[place[0] - 1] if place[0] else 0) + place[1]

    def between(self, start: tuple[int, int], end: tuple[int, int]) -> list[bytes]:
        """The text between two places as frames; untouched frames are not opened."""
        (first, left), (last, right) = start, end
        if first == last:
            return [pack(self.opened[first][left:right])] if left < right else []
        head = [pack(self.opened[first][left:])] if left else [self.frames[first]]
        tail = [pack(self.opened[last][:right])] if right else []
        return head + self.frames[first + 1 : last] + tail


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers that depend on the id and the seed alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def rearrange(text: StoredText, reserved: bool, numbers: list[int], rearranged: int, suffix_first: int) -> tuple[int, str, int | None, int | None, list[bytes]]:
    """Units, form, characters of prefix and middle, and the frames of the example."""
    n = text.units[-1] if text.units else 0
    if not n or reserved or numbers[2] % 100 >= rearranged:
        return n, "plain", None, None, text.frames
    cuts = [text.place(unit) for unit in sorted(number % (n + 1) for number in numbers[:2])]
    prefix, middle, suffix = (text.between(a, b) for a, b in zip([(0, 0), *cuts], [*cuts, (len(text.frames), 0)]))
    before, after = map(text.offset, cuts)
    if numbers[3] % 100 < suffix_first:
        form, order = "spm", [MARKERS[SUFFIX], *suffix, MARKERS[PREFIX], *prefix]
    else:
        form, order = "psm", [MARKERS[PREFIX], *prefix, MARKERS[SUFFIX], *suffix]
    return n, form, before, after - before, [*order, MARKERS[MIDDLE], *middle]


def restored(output: list[bytes], form: str) -> list[bytes]:
    """The frames of the original text, from those of an example."""
    if form == "plain":
        return output
    parts, packed = {}, {frame: marker for marker, frame in MARKERS.items()}
    for frame in output:
        if frame in packed:
            part = parts[packed[frame]] = []
        else:
            part.append(frame)
    return parts[PREFIX] + parts[MIDDLE] + parts[SUFFIX]


def digest(frames: list[bytes]) -> str:
    total = hashlib.sha256()
    for frame in frames:
        total.update(_unpack(frame))
    return total.hexdigest()


def _mapped(rows: DataFrame, schema: str, one: Callable[..., tuple]) -> DataFrame:
    """``one`` applied to every row; Arrow values keep large ids exact beside nulls."""
    names = [column.split()[0] for column in schema.split(", ")]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = _arrow_types(schema)
        for part in parts:
            # Few rows at a time, as a single text may be very long.
            for start in range(0, part.num_rows, 500):
                found = [one(*row) for row in zip(*(column.to_pylist() for column in part.slice(start, 500).columns))]
                columns = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return rows.mapInArrow(batches, schema)


def _arrow_types(schema: str) -> list[pa.DataType]:
    known = {"long": pa.int64(), "boolean": pa.bool_(), "string": pa.string(), "array<long>": pa.list_(pa.int64()), "array<binary>": pa.list_(pa.binary())}
    return [known[column.split()[1]] for column in schema.split(", ")]


def store_texts(docs: DataFrame) -> DataFrame:
    """Each text of ``docs`` in frames: ``doc_id``, ``reserved`` (the text holds a marker),
    ``frames``, and the cumulative ``units`` and ``chars``.

    Write the result to a table to cut the same texts again with another seed or other shares.  A
    null text counts as empty and has no frames.
    """

    def one(doc_id: int | None, text: str | None) -> tuple:
        text = text or ""
        return doc_id, any(marker in text for marker in MARKERS), *to_frames(text)

    return _mapped(docs.select("doc_id", "text"), FRAMES, one)


def fill_in_middle(stored: DataFrame, seed: int = SEED, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """One training example of each text in ``stored`` (see ``store_texts``).

    Columns: ``doc_id``, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``,
    the example as frames.  Two units, drawn from ``seed`` and ``doc_id``, part the text into
    prefix, middle and suffix.  The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix,
    prefix, middle) or ``plain``: unchanged, as are empty texts and those that hold a marker.  Rows
    that repeat an id and text give equal examples; a null id draws like one without digits.
    """

    def one(doc_id: int | None, reserved: bool, frames: list[bytes], units: list[int], chars: list[int]) -> tuple:
        return doc_id, *rearrange(StoredText(frames, units, chars), reserved, draws(doc_id, seed), rearranged, suffix_first)

    return _mapped(stored.select("doc_id", "reserved", "frames", "units", "chars"), EXAMPLES, one)


def example_digests(examples: DataFrame) -> DataFrame:
    """SHA-256 of each example and of the text restored from it, instead of the example itself."""

    def one(doc_id: int | None, n: int, form: str, prefix: int | None, middle: int | None, output: list[bytes]) -> tuple:
        return doc_id, n, form, prefix, middle, digest(output), digest(restored(output, form))

    return _mapped(examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output"), DIGESTS, one)


def run_fill_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """Digests of one fill-in-the-middle example of every document under ``root``."""
    return example_digests(fill_in_middle(store_texts(read_corpus(spark, root, "documents"))))
