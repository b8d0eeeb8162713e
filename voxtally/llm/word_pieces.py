"""SentencePiece encoding and decoding with a byte-pair model, by a lattice of its pieces.

The lattice of a word holds every piece at every place where it occurs.  A
Viterbi fold walks through it and keeps, for each prefix of the word, the
piece that its encoding ends with.  A byte-pair model merges neighbours in
order of rank instead of maximising a sum of scores, so a path may go on with
a piece only if merging would have left the border between it and the piece
before alone.  Exactly one path does that, and it gives the model's own ids.

Whether a border holds follows from how a piece is merged: ``rights`` maps
the length of each token that is its last one at some time to the rank of the
merge that ends it, ``lefts`` does so for its first tokens.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from voxtally.llm.textbytes import give_back, slices, small_batches, utf8

NEVER = 2**31 - 1
_BLANK = "▁"
_SLICE = 1 << 19  # bytes of text that are split at a time
_BLOCK = 64  # letters of a word that are folded at a time; at least those of the longest piece


class Piece(NamedTuple):
    name: str
    id: int
    rank: int
    lefts: dict[int, int]
    rights: dict[int, int]


class Pieces(NamedTuple):
    """The pieces of a model, the ids of its 256 byte pieces, and the bytes that each id stands for."""
    table: dict[str, Piece]
    byte_ids: list[int]
    decoded: list[bytes]


def _merged(piece: str, ranks: dict[str, int]) -> tuple[dict[int, int], dict[int, int]] | None:
    """``lefts`` and ``rights`` of a piece; none if merging its characters doesn't lead to it."""
    tokens, lefts, rights = list(piece), {}, {}
    while len(tokens) > 1:
        rank, at = min((ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(tokens, tokens[1:])))
        if rank == NEVER:
            return None
        if at == 0:
            lefts[len(tokens[0])] = rank
        if at == len(tokens) - 2:
            rights[len(tokens[-1])] = rank
        tokens[at:at + 2] = [tokens[at] + tokens[at + 1]]
    return lefts | {len(piece): NEVER}, rights | {len(piece): NEVER}


def load_pieces(model_file: str) -> Pieces:
    """Read a SentencePiece model of the byte-pair kind with byte fallback."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in range(len(names))]
    ranks = {p: int(-model.get_score(i)) for i, p in enumerate(names) if not special[i]}
    table = {p: Piece(p, i, ranks[p], *merges)
             for i, p in enumerate(names) if not special[i] and (merges := _merged(p, ranks))}
    decoded = [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else b"" if special[i] else p.replace(_BLANK, " ").encode()
               for i, p in enumerate(names)]
    return Pieces(table, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], decoded)


def _holds(before: Piece, piece: Piece, table: dict[str, Piece]) -> bool:
    """Whether merging leaves the border between two neighbouring pieces alone."""
    return not any((cross := table.get(before.name[-x:] + piece.name[:y])) and cross.rank < dies and cross.rank <= until
                   for x, dies in before.rights.items() for y, until in piece.lefts.items())


def encode_word(word: str, pieces: Pieces, longest: int, borders: dict[int, bool]) -> list[int]:
    """The ids of one word by the fold described above, in time proportional to its length.

    ``borders`` remembers which pairs of pieces hold, from word to word.
    """
    table = pieces.table
    find, known = table.get, borders.get
    ends: list[tuple[int, Piece | None]] = [(0, None)]  # start and piece of the token that each prefix ends with
    for end in range(1, len(word) + 1):
        for start in range(end - longest if end > longest else 0, end):
            piece = find(word[start:end])
            if piece is None:
                continue
            before = ends[start][1]
            if before is not None:
                holds = known(before.id << 32 | piece.id)
                if holds is None:
                    holds = borders[before.id << 32 | piece.id] = _holds(before, piece, table)
                if not holds:
                    continue
            ends.append((start, piece))
            break
        else:
            ends.append((end - 1, None))
    out, end = [], len(word)
    while end:
        start, piece = ends[end]
        out.append([piece.id] if piece else [pieces.byte_ids[b] for b in word[start:end].encode()])
        end = start
    return [i for ids in reversed(out) for i in ids]


def word_key(word: str) -> Column:
    """What the rows of a lattice carry of their word: the word itself, or a hash of a long one."""
    return F.when(F.char_length(word) > _BLOCK, F.concat(F.lit("#" * _BLOCK), F.sha2(word, 256))).otherwise(F.col(word))


def encode_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """``words`` with the column ``tokens``; its ``word`` is distinct, and blanks are written as U+2581.

    Explodes the substrings up to the longest piece, joins them to the piece
    table, groups the matches by word, and folds each lattice.  A lattice is
    many times the size of its word, so the words are partitioned before, by
    the column ``key`` (``word_key``), and their lattices are made where they
    are.  Words without that column get it here.
    """
    if "key" not in words.columns:
        words = words.withColumn("key", word_key("word")).repartition("key")
    spark = words.sparkSession
    longest = max(map(len, pieces.table))
    spine = lambda ranks: [ranks.get(n, -1) for n in range(1, max(ranks) + 1)]
    table = spark.createDataFrame(
        [(name, p.id, p.rank, spine(p.lefts), spine(p.rights)) for name, p in pieces.table.items()],
        "piece string, id int, rank int, lefts array<int>, rights array<int>")
    others = [c for c in words.columns if c not in ("key", "word")]
    start, end, size = F.col("start"), F.col("end"), F.char_length("word")
    # The rows of a long word carry the letters before ``end`` instead of the word.
    edges = (words.filter(size > 0).withColumn("long", size > _BLOCK)
             .select("*", F.explode(F.sequence(F.lit(1), size)).alias("end"))
             .select("key", "end",
                     F.when(F.col("long"), F.greatest(end - longest, F.lit(0))).otherwise(0).alias("skipped"),
                     F.when(F.col("long"), F.substring("word", F.greatest(end - longest, F.lit(0)) + 1, F.lit(longest))).otherwise(F.col("word")).alias("letters"),
                     F.when(F.col("long") & (end == 1), F.col("word")).alias("long_word"),
                     *[F.when(end == 1, F.col(c)).alias(c) for c in others],  # once per word is enough
                     F.explode(F.sequence(F.greatest(end - longest, F.lit(0)), end - 1)).alias("start"))
             .withColumn("piece", F.col("letters").substr(start - F.col("skipped") + 1, end - start))
             .join(F.broadcast(table), "piece", "left")  # one row per piece of the model
             .filter("id is not null or end - start = 1"))
    lattices = edges.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("end", "start", "id", "rank", "lefts", "rights"))).alias("edges"),
        *[F.first(c, ignorenulls=True).alias(c) for c in ["long_word", *others]])
    # Where the edges of each end begin in a long word: its steps read only those nearby, so their cost doesn't grow with the word.
    lattices = lattices.select(F.coalesce("long_word", "key").alias("word"), "edges", *others, F.when(
        F.col("long_word").isNotNull(), F.filter(F.sequence(F.lit(1), F.size("edges")), lambda i: (i == 1) | (
            F.get("edges", i - 1)["end"] != F.get("edges", i - 2)["end"]))).alias("begins"))

    def between(low, high):
        first = F.get("begins", low)
        return F.slice("edges", first, F.coalesce(F.get("begins", high), F.size("edges") + 1) - first)

    def holds(before, edge, near):
        at = edge["start"]
        crossing = F.exists(near, lambda c: (c["start"] < at) & (c["end"] > at) & c["rank"].isNotNull()
                            & (c["rank"] < F.coalesce(F.get(before["rights"], at - c["start"] - 1), F.lit(-1)))
                            & (c["rank"] <= F.coalesce(F.get(edge["lefts"], c["end"] - at - 1), F.lit(-1))))
        return (at == 0) | edge["id"].isNull() | before["id"].isNull() | ~crossing

    def fold(some, ends, skipped, near):
        """``ends``, those of the prefixes longer than ``skipped``, and what the edges in ``some`` add to them."""
        return F.aggregate(some, ends, lambda ends, edge: F.when(
            (F.size(ends) == edge["end"] - 1 - skipped) & holds(F.get(ends, edge["start"] - 1 - skipped), edge, near(edge)),
            F.concat(ends, F.array(edge))).otherwise(ends))

    def next_block(blocks, low):
        last = F.coalesce(F.get(blocks, F.size(blocks) - 1), none)
        ends = fold(between(low, low + _BLOCK), last, low - F.size(last), lambda edge: between(edge["start"], edge["end"]))
        return F.concat(blocks, F.array(F.slice(ends, F.size(last) + 1, F.lit(_BLOCK))))

    none, lows = F.slice("edges", 1, 0), F.sequence(F.lit(0), size - 1, F.lit(_BLOCK))
    path = F.when(F.col("begins").isNull(), fold("edges", none, F.lit(0), lambda edge: "edges")).otherwise(
        F.flatten(F.aggregate(lows, F.slice(F.array("edges"), 1, 0), next_block)))

    # Back from the end of the word: the token there, then the one that ends where it starts, and so on.
    def walk(at, high, low):
        return F.aggregate(F.sequence(high, low + 1, F.lit(-1)), F.struct(at.alias("at"), F.slice("path", 1, 0).alias("tokens")),
                           lambda s, end: F.when(s["at"] != end, s).otherwise(F.struct(
                               F.get("path", end - 1)["start"].alias("at"),
                               F.concat(F.array(F.get("path", end - 1)), s["tokens"]).alias("tokens"))))

    length = F.size("path")
    tokens = F.when(length <= _BLOCK, walk(length, length, F.lit(0))["tokens"]).otherwise(F.flatten(F.aggregate(
        F.reverse(lows), F.array(F.struct(length.alias("at"), F.slice("path", 1, 0).alias("tokens"))),
        lambda blocks, low: F.concat(F.array(walk(F.get(blocks, F.lit(0))["at"], F.least(low + _BLOCK, length), low)), blocks))["tokens"]))
    # Exploding a list of one keeps the optimizer from repeating the fold wherever its result is named.
    return (lattices.select("word", *others, F.explode(F.array(path)).alias("path"))
            .select("word", *others, F.transform(tokens, lambda t: F.struct(
                t["id"].alias("id"), F.col("word").substr(t["start"] + 1, t["end"] - t["start"]).alias("piece"))).alias("tokens")))


def _cuts(pieces: Pieces) -> np.ndarray:
    """Whether a text may be cut between two bytes: no piece has both, and the second begins a character."""
    cuts = np.ones((256, 256), bool)
    cuts[:, 0x80:0xC0] = False
    for name in pieces.table:
        letters = [c.encode() for c in name.replace(_BLANK, " ")]
        for a, b in zip(letters, letters[1:]):
            cuts[a[-1], b[0]] = False
    return cuts.ravel()


def _split(texts: pa.Array, cuts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """(words of all texts, where each text begins among them): no piece reaches from one word into the next."""
    data, offsets = utf8(pc.replace_substring(texts, _BLANK, " "))
    filled = offsets[:-1] < offsets[1:]
    data = np.insert(data, offsets[:-1][filled], 32)  # every text that isn't empty starts with a blank
    offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
    begins[offsets] = True
    starts = np.flatnonzero(begins)
    words = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data)])
    return words, np.searchsorted(starts, offsets)


def _dealt(documents: DataFrame, parts: int) -> DataFrame:
    """(part, rows): the documents as compressed blocks of rows, each part in one partition."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in slices(batch.column("text"), 1 << 20):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as out:
                    out.write_batch(batch.slice(start, len(texts)))
                start += len(texts)
                rows = sink.getvalue().to_pybytes()
                yield pa.RecordBatch.from_pydict({"part": pa.array([zlib.crc32(rows) % parts], pa.int32()), "rows": pa.array([rows], pa.binary())})
        give_back(at_once=True)
    return documents.mapInArrow(packed, "part int, rows binary").repartition(parts, "part")


def _distinct_words(dealt: DataFrame, cuts: np.ndarray) -> DataFrame:
    """(part, word) of the texts in each part."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, pa.Array] = {}
        for batch in batches:
            for part, rows in zip(batch.column("part").to_pylist(), batch.column("rows")):
                texts = pa.ipc.open_stream(rows.as_buffer()).read_all()["text"].combine_chunks()
                for some in slices(texts, _SLICE):
                    words = _split(some, cuts)[0].unique()
                    if part in seen:
                        words = words.filter(pc.invert(pc.is_in(words, seen[part])))
                    seen[part] = pa.concat_arrays([seen[part], words]) if part in seen else words
                    yield pa.RecordBatch.from_pydict({"part": pa.array([part] * len(words), pa.int32()), "word": words.cast(pa.string())})
        seen.clear()
        give_back(at_once=True)
    return dealt.mapInArrow(found, "part int, word string")


def _speller(decoded: list[bytes]) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Finds the bytes that lists of ids stand for, and where those of each list begin."""
    names = [*decoded, b""]
    sizes, flat = np.array([len(n) for n in names]), np.frombuffer(b"".join(names), np.uint8)
    begins = np.cumsum(sizes) - sizes

    def spell(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        counts = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
        own = lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
        own = np.where((own < 0) | (own >= len(names)), len(names) - 1, own)
        n = sizes[own]
        ends = np.cumsum(n)
        letters = flat[np.repeat(begins[own] - ends + n, n) + np.arange(int(n.sum()))]
        return letters, np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
    return spell


def _decoder(decoded: list[bytes]) -> Callable[[pa.Array], pa.Array]:
    spell = _speller(decoded)

    def decode(lists: pa.Array) -> pa.Array:
        letters, bounds = spell(lists)
        raw = letters.tobytes()
        return pa.array([raw[s:e].removeprefix(b" ").decode("utf-8", "replace") for s, e in zip(bounds, bounds[1:])], pa.string())
    return decode


def _joined(documents: DataFrame, model_file: str, ids: str, decoded: str | None, part_bytes: int) -> DataFrame:
    """``documents`` with their ids and, if named, the texts that these decode to.

    Documents are dealt to parts of about ``part_bytes`` of text.  Each
    distinct word is encoded once, for all parts that have it, and goes back
    to these, so a task holds the words of its own part only.
    """
    spark = documents.sparkSession
    small_batches(spark)
    pieces = load_pieces(model_file)
    cuts = _cuts(pieces)
    shared = spark.sparkContext.broadcast(pieces.decoded)
    parts = (documents.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // part_bytes + 1
    dealt = _dealt(documents, parts)

    words = (_distinct_words(dealt, cuts).withColumn("word", F.translate("word", " ", _BLANK)).repartition(4 * parts, word_key("word"))
             .groupBy(word_key("word").alias("key"), "word").agg(F.collect_list("part").alias("parts")))
    of_byte = F.array(*map(F.lit, pieces.byte_ids))
    in_bytes = lambda piece: F.transform(F.sequence(F.lit(1), F.octet_length(piece)), lambda i: F.get(
        of_byte, F.conv(F.substring(F.hex(piece), 2 * i - 1, F.lit(2)), 16, 10).cast("int")))
    encoded = encode_words(words, pieces).select(F.explode("parts").alias("part"), F.flatten(F.transform(
        "tokens", lambda t: F.when(t["id"].isNotNull(), F.array(t["id"])).otherwise(in_bytes(t["piece"])))).cast(
            "array<smallint>" if len(pieces.decoded) <= 1 << 15 else "array<int>").alias("ids"))  # every part gets its words' ids: keep them short

    def join(blocks: pa.Table, known: pa.Table) -> pa.Table:
        give_back(at_once=True)  # what the part before this one took
        docs = pa.concat_tables([pa.ipc.open_stream(rows.as_buffer()).read_all() for rows in blocks["rows"]])
        lists, decode, made = known["ids"].combine_chunks().cast(pa.list_(pa.int32())), _decoder(shared.value), []
        letters, begins = _speller(shared.value)(lists)  # the words are what their ids stand for
        names = pa.Array.from_buffers(pa.large_string(), len(lists), [None, pa.py_buffer(begins.astype(np.int64)), pa.py_buffer(letters)])
        for texts in slices(docs["text"].combine_chunks(), _SLICE * 8):
            found, bounds = _split(texts, cuts)
            taken = lists.take(pc.index_in(found, names))
            each = pa.ListArray.from_arrays(taken.offsets.take(pa.array(bounds)), taken.values)
            made.append([each, *([pa.concat_arrays([decode(each.slice(i, 200)) for i in range(0, len(each), 200)])] if decoded else [])])
        for name, column in zip([ids, decoded], zip(*made)):
            docs = docs.append_column(name, pa.chunked_array(list(column)))
        return docs

    schema = StructType([*documents.schema.fields, StructField(ids, ArrayType(IntegerType())),
                         *([StructField(decoded, StringType())] if decoded else [])])
    return dealt.groupBy("part").cogroup(encoded.groupBy("part")).applyInArrow(join, schema)


def encode_texts(documents: DataFrame, model_file: str, ids: str = "ids", part_bytes: int = 20 << 20) -> DataFrame:
    """``documents`` with the column ``ids``: the SentencePiece ids of the whole ``text``.

    Null and empty texts have no ids.  A column of the same name is replaced.
    """
    return _joined(documents.drop(ids), model_file, ids, None, part_bytes)


def decode_texts(df: DataFrame, model_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``df`` with the column ``text``: the texts that the lists in ``ids`` stand for.

    Null and empty lists give an empty text; ids outside the model give nothing.
    """
    shared = df.sparkSession.sparkContext.broadcast(load_pieces(model_file).decoded)

    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = _decoder(shared.value)
        for lists in batches:
            for at in range(0, len(lists), 200):
                yield decode(lists.slice(at, 200))
    return df.withColumn(text, F.arrow_udf(decoded, "string")(ids))


def encode_and_decode(documents: DataFrame, model_file: str, ids: str = "ids", decoded: str = "decoded",
                      part_bytes: int = 20 << 20) -> DataFrame:
    """``documents`` with the columns of ``encode_texts`` and ``decode_texts``, both made in one pass."""
    return _joined(documents.drop(ids, decoded), model_file, ids, decoded, part_bytes)
