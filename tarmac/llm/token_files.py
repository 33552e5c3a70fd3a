"""Token ids in binary files whose documents can be read one by one.

A file holds one zstandard frame per document, then two skippable frames that decompressors pass
over: the documents' ids, and the seek table of the zstandard seekable format (compressed
and plain size and a checksum of each frame, the number of frames, and a closing mark). A reader
takes the tables from the file's end and then decompresses only the frames it wants. Token ids are
little-endian and two bytes wide where the vocabulary allows it, else four."""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from tarmac.llm.texts import column_bytes, slices
from tarmac.sources.tables import durable

END_ID = 1
SKIPPABLE, SEEK_TABLE, SEEK_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
# Stands for a null document id in a file.
NO_ID = -(1 << 63)
# Words whose ids a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 800_000
# Words that are encoded as one text, which takes about half the time of one by one.
WORDS_AT_ONCE = 64
# After an ASCII letter or digit these never join it in one token.
MARKS = b".,;:!?%&*#"


class Encoder:
    """Token ids of texts, encoding each distinct word once, without the marks that follow it.

    The tokenizer must drop white space and treat the words between it alone, as those with word
    ends do. A text's ids are then those of its words in turn."""

    def __init__(self, tokenizer_file: str, end_id: int = END_ID):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.end = np.array([end_id], self.kind).tobytes()
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """The ids of each text and the end id, packed. A null text is an empty one."""
        split = [t.split() if t else [] for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        new = set().union(*split) - self.known.keys()
        marked = {w: len(core) for w in new if (core := w.rstrip(MARKS)) != w and core[-1:].isalnum()}
        parts = {p for w, n in marked.items() for p in (w[:n], w[n:])}
        plain = list(((new - marked.keys()) | parts) - self.known.keys())
        self.known.update(zip(plain, self._encode_words([w.decode("utf-8", "replace") for w in plain])))
        self.known.update((w, self.known[w[:n]] + self.known[w[n:]]) for w, n in marked.items())
        return [b"".join(map(self.known.__getitem__, s)) + self.end for s in split]

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """The packed ids of each word. Where a token starts in the joined words tells which it belongs to."""
        firsts = np.cumsum([0, *(len(w) + 1 for w in words)])
        joined = [" ".join(words[i:i + WORDS_AT_ONCE]) for i in range(0, len(words), WORDS_AT_ONCE)]
        found = self.tokenizer.encode_batch(joined, add_special_tokens=False)
        n = [len(e) for e in found]
        ids = np.fromiter(chain.from_iterable(e.ids for e in found), self.kind, sum(n)).tobytes()
        starts = np.fromiter((start for e in found for start, _ in e.offsets), np.int64, sum(n))
        starts += np.repeat(firsts[:-1:WORDS_AT_ONCE], n)
        cuts = (np.searchsorted(starts, firsts) * self.kind.itemsize).tolist()
        return (ids[a:b] for a, b in zip(cuts, cuts[1:]))


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_file: str, end_id: int) -> Encoder:
    """One encoder per Python worker, so that later tasks know the words of earlier ones."""
    return Encoder(tokenizer_file, end_id)


def _store(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = path[len("file:"):]
    return pyarrow.fs.FileSystem.from_uri(path)


def _skippable(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


class TokenFileWriter:
    """Writes documents to an open binary stream, in the order given."""

    def __init__(self, stream, width: int):
        self.stream, self.width = stream, width
        self.compressor = zstandard.ZstdCompressor(level=3, write_content_size=True)
        self.ids: list[int] = []
        self.frames: list[bytes] = []

    def add(self, doc_id: int | None, tokens: bytes) -> None:
        frame = self.compressor.compress(tokens)
        self.stream.write(frame)
        self.ids.append(NO_ID if doc_id is None else doc_id)
        self.frames.append(struct.pack("<III", len(frame), len(tokens),
                                       xxh64_intdigest(tokens) & 0xFFFFFFFF))

    def finish(self) -> None:
        self.stream.write(_skippable(SKIPPABLE, bytes([self.width]) + np.array(
            self.ids, "<i8").tobytes()))
        self.stream.write(_skippable(SEEK_TABLE, b"".join(self.frames) + struct.pack(
            "<IBI", len(self.frames), HAS_CHECKSUMS, SEEK_END)))


class TokenFileReader:
    """Reads single documents of a token file from a stream that can seek."""

    def __init__(self, stream):
        self.stream = stream
        end = stream.seek(0, 2)
        stream.seek(end - 9)
        n, _, mark = struct.unpack("<IBI", stream.read(9))
        if mark != SEEK_END:
            raise ValueError("not a complete token file")
        tables = end - 17 - 12 * n
        stream.seek(tables + 8)
        self.frames = np.frombuffer(stream.read(12 * n), "<u4").reshape(n, 3)
        stream.seek(tables - 8 * n - 1)
        self.width = stream.read(1)[0]
        self.ids = np.frombuffer(stream.read(8 * n), "<i8")
        self.starts = np.concatenate([[0], np.cumsum(self.frames[:, 0], dtype=np.int64)])
        self.decompressor = zstandard.ZstdDecompressor()

    def tokens(self, at: int) -> np.ndarray:
        """The ids of the document in place ``at``; only its frame is read and decompressed."""
        self.stream.seek(int(self.starts[at]))
        size, plain, checksum = map(int, self.frames[at])
        data = self.decompressor.decompress(self.stream.read(size), max_output_size=plain)
        if len(data) != plain or xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {at} is damaged")
        return np.frombuffer(data, f"<u{self.width}").astype("<u4")

    def places(self, doc_id: int) -> np.ndarray:
        """Where documents of this id stand."""
        return np.flatnonzero(self.ids == doc_id)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str,
                      end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into token files below ``path``, a folder that all
    executors reach, in ascending order of the ids within and across files.

    Returns one row per file: ``file``, ``place`` (its turn), ``documents``, ``tokens`` and ``start``,
    the number of tokens in the files before it. Rows that share an id all stay, ordered by a hash
    of their text; rows without an id come last. A null text is an empty one, which has only the end
    id. A task writes under a name of its own and renames the file when it is whole, so a task that
    runs again does no harm. An empty table has no files."""
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    placed = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_file, end_id)
        place, writer, stream, tokens = TaskContext.get().partitionId(), None, None, 0
        store, folder = _store(path)
        name = f"tokens-{place:06d}"
        draft = f"{folder}/_{name}-{uuid.uuid4().hex}"
        for batch in batches:
            for part in slices(batch, "text"):
                if writer is None:
                    store.create_dir(folder, recursive=True)
                    stream = store.open_output_stream(draft)
                    writer = TokenFileWriter(stream, encoder.kind.itemsize)
                for i, ids in zip(part.column(0).to_pylist(),
                                  encoder.encode(column_bytes(part, "text"))):
                    writer.add(i, ids)
                    tokens += len(ids) // encoder.kind.itemsize
        if writer is not None:
            writer.finish()
            stream.close()
            store.move(draft, f"{folder}/{name}")
            yield pa.RecordBatch.from_pydict({"file": [name], "place": [place],
                                              "documents": [len(writer.ids)], "tokens": [tokens]})

    files = durable(placed.mapInArrow(write, "file string, place long, documents long, tokens long"))
    before = Window.partitionBy(F.lit(0)).orderBy("place").rowsBetween(
        Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(spark: SparkSession, files: DataFrame, path: str) -> DataFrame:
    """The documents of token files: ``doc_id``, ``start`` (tokens of all documents before it) and
    ``ids``, the token ids as little-endian unsigned 32-bit integers. Each file is a task's work."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _store(path)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{folder}/{row['file']}") as stream:
                    reader, start, size = TokenFileReader(stream), row["start"], 0
                    out: tuple[list, list, list] = ([], [], [])
                    for at, doc_id in enumerate(reader.ids.tolist()):
                        ids = reader.tokens(at)
                        for column, value in zip(out, (None if doc_id == NO_ID else doc_id, start,
                                                       ids.tobytes())):
                            column.append(value)
                        start, size = start + len(ids), size + ids.nbytes
                        if size > 8 << 20:
                            yield _documents(out)
                            out, size = ([], [], []), 0
                    yield _documents(out)

    spread = files.select("file", "start").repartition(max(files.count(), 1), "file")
    return spread.mapInArrow(read, "doc_id long, start long, ids binary")


def _documents(columns: tuple[list, list, list]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      names=["doc_id", "start", "ids"])
