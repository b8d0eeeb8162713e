"""Token-id files: documents encoded with a ``tokenizers`` vocabulary, packed as Simple-8b.

A file row is a block of whole documents: their ids, token counts, the first
word of each document in the block, and the packed words.  Blocks and
documents follow each other in ascending ``doc_id`` order over all files.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtally.llm.lexicon import Lexicon
from voxtally.llm.ordered import with_total_before
from voxtally.llm.simple8b import pack, unpack
from voxtally.llm.textbytes import give_back, slices, small_batches, utf8
from voxtally.session import bounded_broadcast

_BLOCK = ("part int, block int, tokens long, doc_ids array<bigint>, sizes array<int>, offsets array<int>, words binary")
#: Bytes: 1 white space, 2 a full stop or comma, 3 an ASCII letter, 9 anything else.
_KIND = np.full(256, 9, np.int8)
_KIND[[9, 10, 13, 32]] = 1
_KIND[[44, 46]] = 2
_KIND[[*range(65, 91), *range(97, 123)]] = 3


@functools.lru_cache(maxsize=1)
def _lexicon(vocabulary: str) -> Lexicon:
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    whole, letters = Tokenizer.from_str(vocabulary), Tokenizer.from_str(vocabulary)
    letters.normalizer = None

    ending = letters.model.end_of_word_suffix
    last = {i for token, i in letters.get_vocab().items() if token.endswith(ending)} if ending else set()

    def encode(words: list[bytes]) -> list[list[int]]:
        """Runs of ASCII letters need lower case only and end with a token of their own, so many share one call."""
        out: list[list[int]] = [[] for _ in words]
        simple = [i for i, w in enumerate(words) if last and w.isalpha()]
        text = [b" ".join(words[i] for i in simple[n:n + 200]).lower().decode() for n in range(0, len(simple), 200)]
        at = iter(simple)
        for encoded in letters.encode_batch_fast(text, add_special_tokens=False):
            word: list[int] = []
            for token in encoded.ids:
                word.append(token)
                if token in last:
                    out[next(at)] = word
                    word = []
        other = [i for i, w in enumerate(words) if not (last and w.isalpha())]
        for i, encoded in zip(other, whole.encode_batch_fast([words[i].decode() for i in other], add_special_tokens=False)):
            out[i] = encoded.ids
        return out
    return Lexicon(encode)


def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of text that the vocabulary encodes independently of each other.

    It drops white space, and never joins a letter with a full stop or comma
    beside it.
    """
    kind = _KIND[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before, after = kind[:-1], kind[1:]
    cut[1:-1] |= (before == 1) | (after == 1) | (before + after == 5)
    at = np.flatnonzero(cut)
    starts, ends = at[:-1], at[1:]
    filled = kind[starts] != 1 if len(starts) else np.zeros(0, bool)
    return starts[filled], ends[filled]


def _encoder(vocabulary, end_id: int, block_bytes: int):
    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, block = _lexicon(vocabulary.value), 0
        for batch in batches:
            ids, at = batch.column("doc_id"), 0
            for part in slices(batch.column("text"), block_bytes):
                data, offsets = utf8(part)
                starts, ends = _pieces(data, offsets)
                flat, sizes = lexicon(data, starts, ends)
                bounds = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, offsets)]
                flat, counts = np.insert(flat, bounds[1:], end_id), np.diff(bounds) + 1
                packed, places = pack(flat, counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("part")[0].as_py()], pa.int32()), pa.array([block], pa.int32()),
                     pa.array([len(flat)], pa.int64()), pa.array([ids.slice(at, len(part)).to_pylist()], pa.list_(pa.int64())),
                     pa.array([counts.astype(np.int32)], pa.list_(pa.int32())),
                     pa.array([places.astype(np.int32)], pa.list_(pa.int32())),
                     pa.array([packed.tobytes()], pa.binary())],
                    ["part", "block", "tokens", "doc_ids", "sizes", "offsets", "words"])
                at, block = at + len(part), block + 1
    return encoded


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 2,
                      block_bytes: int = 2 << 20) -> None:
    """Encode every whole text, end it with ``end_id``, and write the ids to a new folder ``path``.

    A null text counts as empty and leaves the end id alone.  Rows without a
    ``doc_id`` come first; rows with the same one stand in order of their
    texts.  An empty table gives files without rows.
    """
    small_batches(documents.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = documents.sparkSession.sparkContext.broadcast(f.read())  # one vocabulary file
    ordered = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text").withColumn("part", F.spark_partition_id()))
    ordered.mapInArrow(_encoder(vocabulary, end_id, block_bytes), _BLOCK).write.parquet(path)


def _decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    _lexicon.cache_clear()  # a worker that encoded documents before would hold its words while it reads
    give_back(at_once=True)
    for batch in batches:
        for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
            ids = unpack(np.frombuffer(row["words"], np.uint64)).astype("<u4")
            sizes = np.array(row["sizes"], np.int64)
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(row["before"] + ends - sizes, pa.int64()),
                 pa.array([ids[e - n:e].tobytes() for e, n in zip(ends, sizes)], pa.binary())],
                ["doc_id", "start", "ids"])
        give_back()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of ``write_token_files``: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` is a binary of little-endian unsigned 32-bit integers.
    """
    small_batches(spark)
    blocks = spark.read.schema(_BLOCK).parquet(path)
    starts = with_total_before(blocks.select("part", "block", "tokens"), [F.col("part"), F.col("block")], "tokens",
                               "before").drop("tokens")
    return (blocks.join(bounded_broadcast(starts), ["part", "block"]).select("doc_ids", "sizes", "words", "before")
            .mapInArrow(_decoded, "doc_id long, start long, ids binary"))
