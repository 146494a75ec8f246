"""Token ids of a corpus in flat binary files, with Elias-Fano coded document boundaries.

A file holds a range of documents in ascending order of their ids:

    token ids, 2 or 4 bytes each, little-endian, documents one after another
    document ends, counted in tokens from the file's start (``offsets.Ascending``)
    document ids (``offsets.Ascending``), those without id first and left out
    tail: lengths of the two lists, bytes of a token id, documents without id, "TOKENS01"

Each task writes a file of its own name and reports it in a row. Only files that
reported rows name are part of the corpus, so a repeated or lost task does no
harm. Files go to the shared work folder through its own file system.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchline.llm.common import documents, range_bounds, range_of, shuffle_width, staged
from touchline.llm.offsets import Ascending
from touchline.session import fresh_work_dir

VOCABULARY = "word_bpe_49k.json"
END_ID = 2
ROWS_AT_ONCE = 256
# Words remembered in a worker; beyond that it starts over.
REMEMBERED = 800_000

LETTERS = [*map(chr, range(97, 123)), *(chr(c) for c in range(0xC0, 0x100) if c not in (0xD7, 0xF7))]
ONLY_LETTERS = re.compile("[" + "".join(LETTERS) + "]+")

_TAIL = struct.Struct("<QQQQ8s")
_MAGIC = b"TOKENS01"


class WordEncoder(dict):
    """Word to the bytes of its token ids. Texts are encoded word by word, each word once.

    This gives the ids of encoding the text at once for a vocabulary that
    drops white space and case and never joins letters with other signs. Words
    have A-Z in lower case already.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.type = np.dtype(f"<u{self.width}")
        normal, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        # How the model spells each letter. Words of these letters alone go straight to the model.
        self.spelled = {ord(c): split.pre_tokenize_str(normal.normalize_str(c))[0][0] for c in LETTERS}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        if word[-1:] in (b".", b",") and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        elif ONLY_LETTERS.fullmatch(text := word.decode()):
            found = self.tokenizer.model.tokenize(text.translate(self.spelled))
            ids = np.array([token.id for token in found], self.type).tobytes()
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.type).tobytes()
        if len(word) < 64:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").encode().lower().split()))  # for bytes, both know ASCII only


@lru_cache(maxsize=2)
def encoder_of(path: str) -> WordEncoder:
    """One encoder for each worker process, which keeps its words from task to task."""
    return WordEncoder(path)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


class TokenFile:
    """Reads documents of one file without loading the others."""

    def __init__(self, path: str):
        system, name = _open(path)
        self.file = system.open_input_file(name)
        size = self.file.size()
        n_ends, n_ids, self.width, self.unnamed, magic = _TAIL.unpack(self.file.read_at(_TAIL.size, size - _TAIL.size))
        if magic != _MAGIC:
            raise ValueError(f"{path} is not a token file")
        lists = self.file.read_at(n_ends + n_ids, size - _TAIL.size - n_ends - n_ids)
        self.ends, self.ids = Ascending.from_bytes(lists[:n_ends]), Ascending.from_bytes(lists[n_ends:])

    def __len__(self) -> int:
        return len(self.ends)

    def tokens(self, start: int, end: int) -> np.ndarray:
        data = self.file.read_at((end - start) * self.width, start * self.width)
        return np.frombuffer(data, f"<u{self.width}").astype("<u4")

    def __getitem__(self, index: int) -> np.ndarray:
        """The token ids of the file's index-th document, end id included."""
        return self.tokens(self.ends[index - 1] if index else 0, self.ends[index])


def closing(lengths: list[int], names: list[int | None], width: int) -> bytes:
    """What follows the token ids in a file: where documents end, their ids and the tail."""
    unnamed = names.count(None)
    lists = [Ascending.of(np.cumsum(lengths)).to_bytes(), Ascending.of(np.array(names[unnamed:], np.int64)).to_bytes()]
    return b"".join(lists) + _TAIL.pack(*map(len, lists), width, unnamed, _MAGIC)


def write_token_files(spark: SparkSession, docs: DataFrame, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """Write all of docs and return a row (part, path, n_docs, n_tokens, start) for each file, in order of part.

    start is the number of tokens in the files before it. NULL texts are empty
    and get the end id only. Documents without id come first, documents that
    share an id are ordered by their text. An empty table gives no file.
    """
    folder = fresh_work_dir(spark, "token_files")
    parts = shuffle_width(spark)
    bounds = range_bounds(docs, "doc_id", parts)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, out = encoder_of(vocabulary), None, None
        end = np.array([end_id], encoder.type).tobytes()
        lengths, names = [], []
        for batch in batches:
            for low in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(low, ROWS_AT_ONCE)
                if out is None:
                    part = rows.column(0)[0].as_py()
                    path = f"{folder}/{part:06}-{uuid.uuid4().hex}.tokens"
                    system, name = _open(path)
                    system.create_dir(os.path.dirname(name))
                    out = system.open_output_stream(name)
                encoded = [encoder.encode(text) + end for text in rows.column(2).to_pylist()]
                out.write(b"".join(encoded))
                lengths += [len(ids) // encoder.width for ids in encoded]
                names += rows.column(1).to_pylist()
        if out is None:
            return
        out.write(closing(lengths, names, encoder.width))
        out.close()
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [path], "n_docs": [len(names)],
                                          "n_tokens": [sum(lengths)]})

    dealt = docs.select(range_of(F.col("doc_id"), bounds).cast("int").alias("part"), F.col("doc_id").cast("long"), "text")
    written = (dealt.repartitionById(parts, F.col("part")).sortWithinPartitions("doc_id", "text")
               .mapInArrow(write, "part int, path string, n_docs long, n_tokens long"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    return staged(spark, written, "token_file_list").withColumn(
        "start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_boundaries(files: DataFrame, parts: int) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files, read back from them.

    start counts the tokens of all documents before it. ids_crc32 is that of
    the document's ids as unsigned 32-bit little-endian numbers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file = TokenFile(path)
                ends = file.ends.all()
                starts = np.concatenate([[0], ends[:-1]])
                names = [None] * file.unnamed + file.ids.all().tolist()
                for low in range(0, len(file), ROWS_AT_ONCE):
                    high = min(low + ROWS_AT_ONCE, len(file))
                    ids, first = file.tokens(starts[low], ends[high - 1]), starts[low]
                    sums = [zlib.crc32(ids[s - first:e - first]) for s, e in zip(starts[low:high], ends[low:high])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names[low:high], pa.int64()), pa.array(starts[low:high] + start),
                         pa.array(ends[low:high] - starts[low:high]), pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.select("path", "start").repartition(parts).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return read_boundaries(write_token_files(spark, documents(spark, base), path), shuffle_width(spark))
