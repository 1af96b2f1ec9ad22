"""Byte-level BPE encoding and decoding over Arrow batches.

Texts are cut before white space, where no token can reach across.  Each distinct chunk is
encoded once by the ``tokenizers`` library, and array operations put the ids, and the place
of each token in its text, together.  Ids are packed as little-endian unsigned 32-bit
numbers, the usual form of token files.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

#: Pieces that are merged on their own: contractions, words, numbers, signs, white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Bytes of text that are encoded at a time, and chunks whose ids are remembered.
_SLICE_BYTES = 1 << 20
_REMEMBERED = 100_000


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves, the others for the characters from 256 on.
    """
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class ByteBpe:
    """An encoder and decoder for one rank file (base64 token, rank on each line)."""

    def __init__(self, ranks: bytes):
        pairs = [line.split() for line in ranks.splitlines() if line]
        rank_of = {base64.b64decode(token): int(rank) for token, rank in pairs}
        names = byte_characters()
        spell = {t: "".join(map(names.__getitem__, t)) for t in rank_of}
        merges = []
        for token in sorted((t for t in rank_of if len(t) > 1), key=rank_of.get):
            left, right = _last_merge(token, rank_of)
            merges.append((spell[left], spell[right]))
        vocabulary = {spell[t]: rank for t, rank in rank_of.items()}
        self._tokenizer = Tokenizer(models.BPE(vocabulary, merges))
        self._tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self._known: dict[str, bytes] = {}
        spelled = [b""] * (max(rank_of.values(), default=-1) + 1)
        for token, rank in rank_of.items():
            spelled[rank] = token
        self._bytes = np.frombuffer(b"".join(spelled), np.uint8)
        self._lengths = np.array([len(t) for t in spelled], np.int64)
        self._starts = np.cumsum(self._lengths) - self._lengths

    def encode(self, texts: pa.StringArray) -> list[np.ndarray]:
        """The token ids of each text; none may be null."""
        chunks, first = _chunks(texts)
        coded = chunks.dictionary_encode()
        ids = self._encode_distinct(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        codes = coded.indices.to_numpy()
        table = np.frombuffer(b"".join(ids), np.uint32)
        tokens = _gather(table, (np.cumsum(lengths) - lengths)[codes], lengths[codes])
        bounds = np.concatenate(([0], np.cumsum(lengths[codes])))[first]
        return [tokens[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]

    def _encode_distinct(self, chunks: list[str]) -> list[bytes]:
        """The packed ids of each chunk; those seen before are remembered."""
        if len(self._known) > _REMEMBERED:
            self._known.clear()
        new = [c for c in chunks if c not in self._known]
        encoded = self._tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self._known.update((c, np.array(e.ids, np.uint32).tobytes()) for c, e in zip(new, encoded, strict=True))
        return [self._known[c] for c in chunks]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of a run of tokens; a run may begin or end within a character."""
        return _gather(self._bytes, self._starts[ids], self._lengths[ids]).tobytes()

    def char_starts(self, ids: np.ndarray) -> np.ndarray:
        """For each token, the index of the character that its first byte belongs to."""
        data = np.frombuffer(self.decode(ids), np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        lengths = self._lengths[ids]
        return character[np.cumsum(lengths) - lengths].astype(np.uint32)


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Runs of ``values``, one after another."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


def _last_merge(token: bytes, rank_of: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two parts whose merge made a token: merging by rank below its own ends in them."""
    parts, limit = [token[i:i + 1] for i in range(len(token))], rank_of[token]
    while len(parts) > 2:
        ranks = [rank_of.get(a + b, limit) for a, b in zip(parts, parts[1:], strict=False)]
        at = min(range(len(ranks)), key=ranks.__getitem__)
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


@lru_cache(maxsize=2)
def _coder(ranks: bytes) -> ByteBpe:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return ByteBpe(ranks)


def _chunks(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Texts cut into chunks, and the number of the first chunk of each text (and the end).

    A cut lies before ASCII white space that follows something else, and before an ASCII
    sign that follows an ASCII letter.  The split pattern has boundaries there, too, and its
    matches on either side do not depend on the other side.  After a character of three
    bytes or one from U+0080 to U+00BF, which may be white space itself, there is no cut.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    space = (data == 32) | ((data >= 9) & (data <= 13))
    solid = (data < 0x80) & ~space
    solid[1:] |= (data[1:] >= 0x80) & (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    lower = data | 0x20
    letter = (lower >= ord("a")) & (lower <= ord("z"))
    sign = (data > 32) & (data < 127) & ~letter & ~((data >= ord("0")) & (data <= ord("9")))
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (space[1:] & solid[:-1]) | (sign[1:] & letter[:-1])
    cut[offsets] = True
    cut[-1] = True
    bounds = np.flatnonzero(cut)
    chunks = pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data)))
    return chunks, np.searchsorted(bounds, offsets)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch of ids and texts in parts of a few megabytes, whole texts each."""
    texts = pc.fill_null(batch.column(1), "")
    batch = pa.RecordBatch.from_arrays([batch.column(0), texts], ["id", "text"])
    sizes = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64))
    start = 0
    while start < batch.num_rows:
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + _SLICE_BYTES, "right")))
        yield batch.slice(start, end - start)
        start = end


def encode_documents(docs: DataFrame, rank_file: str, id_column: str = "doc_id",
                     text_column: str = "text", offsets: bool = True) -> DataFrame:
    """Token ids of every whole text.

    ``rank_file`` is read once, on the driver (a vocabulary, about 1 MB).  Returns doc_id,
    token_ids (packed unsigned 32-bit numbers) and, with ``offsets``, char_starts: for each
    token, packed likewise, the character of the text in which it begins.  Tokens that split
    a character share its index.  Strings that name special tokens are ordinary text.  Null
    and empty texts have no tokens; repeated rows each come back; other columns are ignored.
    """
    with open(rank_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks.value)
        for batch in batches:
            for part in _slices(batch):
                ids = coder.encode(part.column(1))
                columns = [part.column(0), pa.array([x.tobytes() for x in ids], pa.binary())]
                if offsets:
                    columns.append(pa.array([coder.char_starts(x).tobytes() for x in ids], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names[:len(columns)])
            # Arrow keeps freed memory for later, of which an executor with several tasks has little.
            pa.default_memory_pool().release_unused()

    names = ["doc_id", "token_ids", "char_starts"]
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, token_ids binary" + ", char_starts binary" * offsets
    return source.mapInArrow(run, schema)


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` with its tokens as bytes in a column ``decoded``.

    Bytes, because a run of tokens need not end with a whole character; those of a whole
    text are its UTF-8 form.
    """
    with open(rank_file, "rb") as file:
        ranks = encoded.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [np.frombuffer(x or b"", "<u4") for x in part.column("token_ids").to_pylist()]
                decoded = pa.array([coder.decode(x) for x in ids], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], [*part.schema.names, "decoded"])

    schema = StructType([*encoded.schema.fields, StructField("decoded", BinaryType())])
    return encoded.mapInArrow(run, schema)
