"""Convert ARC archives to WARC: read their records, synthesise the WARC fields, write and read WARC files.

An ARC file starts with a version block.  Its second line names the version
and its third line the fields of all later header lines: five in version 1,
ten in version 2.  Every header line ends with the length of what follows.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtally.session import bounded_broadcast, checkpointed

#: Header fields by version, for archives whose version block doesn't list them.
ARC_FIELDS = {b"1": b"URL IP-address Archive-date Content-type Archive-length",
              b"2": b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}
_ARC = "archive string, position long, uri string, ip string, date string, mime string, skipped long, content binary"
_WARC = "type string, id string, uri string, date string, refers_to string, digest string, content binary"
_BREAK = "\r\n"
_GZIP = b"\x1f\x8b\x08"


def _unzipped(content: bytes, piece_bytes: int = 1 << 16) -> Iterator[bytes | None]:
    """The file in pieces, unzipped if it is gzipped; ``None`` stands where data are damaged or missing.

    After a damaged gzip member it goes on with the next one that can be read.
    """
    at, zipped = 0, content.startswith(_GZIP)
    while not zipped and at < len(content):
        yield content[at:at + piece_bytes]
        at += piece_bytes
    while zipped and at >= 0:
        begin, member = at, zlib.decompressobj(31)
        try:
            while not member.eof and at < len(content):
                piece = content[at:at + piece_bytes]
                at += len(piece)
                yield member.decompress(piece)
        except zlib.error:
            pass
        at -= len(member.unused_data)
        if not member.eof:
            at = begin + 1
            yield None
            yield b""
        at = content.find(_GZIP, at)


class _Source:
    """A file that is read from front to back, holding little more than one record of it.

    A damaged place ends one stretch and begins the next; no record reaches over it.
    """

    def __init__(self, content: bytes):
        self.pieces, self.data, self.at, self.ended = _unzipped(content), bytearray(), 0, False

    def _read(self) -> bool:
        if not self.ended:
            piece = next(self.pieces, None)
            self.ended = piece is None
            self.data += piece or b""
        return not self.ended

    def more(self) -> bool:
        """Whether anything is left, in this stretch or in a later one."""
        while not self.data:
            if not self._read():
                self.ended = False
                if not self._read():  # nothing begins after this end
                    return False
        return True

    def take(self, size: int) -> bytes:
        """The next ``size`` bytes, or what is left of the stretch."""
        while len(self.data) < size and self._read():
            pass
        taken = bytes(self.data[:size])
        del self.data[:size]
        self.at += len(taken)
        return taken

    def through(self, mark: bytes) -> bytes:
        """Everything up to the next ``mark`` and the mark itself, or what is left of the stretch."""
        seen = 0
        while (found := self.data.find(mark, seen)) < 0:
            seen = max(0, len(self.data) - len(mark) + 1)
            if not self._read():
                return self.take(len(self.data))
        return self.take(found + len(mark))


def _arc_header(line: bytes, layouts: list[list[bytes]], dated: bool) -> dict[bytes, bytes] | None:
    """The fields of a header line, or None if it isn't one; with ``dated`` it must also name a time."""
    for names in layouts:
        values = line.rsplit(b" ", len(names) - 1)  # an address may hold blanks itself
        fields = dict(zip(names, values))
        if len(values) == len(names) and values[-1].isdigit() and (
                not dated or re.fullmatch(rb"\d{8,14}", fields.get(b"archive-date", b""))):
            return fields
    return None


def arc_records(content: bytes) -> Iterator[tuple]:
    """(position, uri, ip, date, mime, skipped, content) of each record after the version block.

    A record that is cut off gives what is there.  After a line that should be
    a header and isn't, reading goes on at the next line that is one and names
    a time.  What lies between comes as a row of its own, without content,
    with the number of bytes ``skipped``; records have 0 there.
    """
    source, skipped, known = _Source(content), 0, [ARC_FIELDS[v].lower().split() for v in (b"2", b"1")]
    layouts = known
    while source.more():
        at, line = source.at, source.through(b"\n")
        if not line.strip():  # records are parted by a line break
            skipped += len(line) if skipped else 0
            continue
        header = _arc_header(line.strip(), layouts, dated=bool(skipped) or layouts is known)
        if header is None:
            skipped += len(line)
            continue
        if skipped:
            yield at - skipped, None, None, None, None, skipped, None
            skipped = 0
        body = source.take(int(header[layouts[0][-1]]))
        if header[b"url"].startswith(b"filedesc:"):
            block = body.split(b"\n")
            listed = block[1].lower().split() if len(block) > 1 else []
            if b"url" not in listed:
                listed = ARC_FIELDS.get(block[0].split(b" ")[0], ARC_FIELDS[b"1"]).lower().split()
            layouts = [listed]
        else:
            text = [header.get(k, b"").decode("utf-8", "replace") for k in (b"url", b"ip-address", b"archive-date", b"content-type")]
            yield at, *text, 0, body
    if skipped:
        yield source.at - skipped, None, None, None, None, skipped, None


def _frames(rows: Iterable[tuple], schema: str, max_bytes: int = 4 << 20) -> Iterator[pd.DataFrame]:
    """The rows, whose last column is their content, in tables of about ``max_bytes``."""
    columns, held, size = [f.split()[0] for f in schema.split(", ")], [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1] or b"") + 200
        if size > max_bytes:
            yield pd.DataFrame(held, columns=columns)
            held, size = [], 0
    yield pd.DataFrame(held, columns=columns)


def _arc_rows(archives: DataFrame) -> DataFrame:
    def parsed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from _frames(((path, *r) for path, content in zip(batch["path"], batch["content"]) if content
                                for r in arc_records(bytes(content))), _ARC)
    return archives.select("path", "content").mapInPandas(parsed, _ARC)


def read_arc(archives: DataFrame) -> DataFrame:
    """The records of ARC files given as ``path`` and ``content``, as Spark's ``binaryFile`` source reads them.

    Files may be gzipped.  Null and empty files have no records.  Of damaged
    files all records come that can be found; ``damaged_parts`` lists the rest.
    """
    return _arc_rows(archives).filter("skipped = 0").drop("skipped")


def damaged_parts(archives: DataFrame) -> DataFrame:
    """(archive, position, skipped): the stretches of unzipped ARC files in which no record was found, in bytes."""
    return _arc_rows(archives).filter("skipped > 0").select("archive", "position", "skipped")


def http_parts(content: str = "content") -> tuple[Column, Column]:
    """(headers, payload) of a record's content; all of it is payload if it has no HTTP headers."""
    raw = F.col(content)
    text = raw.cast("string")
    # Latin-1 has one character per byte, so positions in it are byte positions.
    cut = F.when(text.startswith("HTTP/"), F.instr(F.decode(raw, "ISO-8859-1"), _BREAK * 2)).otherwise(0)
    headers = F.when(cut > 0, F.substring(raw, F.lit(1), cut + 3)).otherwise(F.lit(b""))
    payload = F.when(cut > 0, F.substring(raw, cut + 4, F.length(raw))).otherwise(raw)
    return headers.cast("string"), payload


def to_warc(records: DataFrame, newest: Column, revisit_bytes: int = 1000) -> DataFrame:
    """WARC records equivalent to the ARC records of ``read_arc``.

    Adds what ARC lacks: a record id made from address, date and content, the
    date in ISO form, the type, and the payload's SHA-1 digest.  Of records
    with equal payloads of ``revisit_bytes`` or more, the one with the largest
    ``newest`` keeps it; the others become revisits that name it and hold
    their HTTP headers only.
    """
    headers, payload = http_parts()
    made = F.sha1(F.concat_ws("\n", "uri", "date", newest.cast("string"), F.sha1("content")))
    uuid = F.concat(F.lit("urn:uuid:"), F.concat_ws("-", F.substring(made, 1, 8), F.substring(made, 9, 4),
                                                    F.concat(F.lit("5"), F.substring(made, 14, 3)),
                                                    F.concat(F.lit("8"), F.substring(made, 18, 3)), F.substring(made, 21, 12)))
    iso = F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    rows = records.select("uri", iso.alias("date"), uuid.alias("id"), headers.alias("headers"),
                          F.sha1(payload).alias("digest"), F.length(payload).alias("size"), newest.alias("newest"), "content")
    shared = (rows.filter(F.col("size") >= revisit_bytes).groupBy("digest")
              .agg(F.max(F.struct("newest", "id")).alias("holder"), F.count("*").alias("n")).filter("n > 1")
              .select("digest", F.col("holder.id").alias("holder")))
    repeats = F.col("holder").isNotNull() & (F.col("holder") != F.col("id")) & (F.col("size") >= revisit_bytes)
    # Stored, as its size is checked before it is joined, and each reading would parse all archives.
    return (rows.join(bounded_broadcast(checkpointed(shared)), "digest", "left")
            .select(F.when(repeats, "revisit").when(F.col("headers") == "", "resource").otherwise("response").alias("type"),
                    "id", "uri", "date", F.when(repeats, F.col("holder")).alias("refers_to"), "digest",
                    F.when(repeats, F.col("headers").cast("binary")).otherwise(F.col("content")).alias("content")))


def write_warc(records: DataFrame, path: str, records_per_file: int = 5_000) -> None:
    """Write WARC records (``type``, ``id``, ``uri``, ``date``, ``refers_to``, ``digest``, ``content``) to a new folder.

    A record ends with two line breaks, so Spark's text writer writes the
    files, with these as its line end.
    """
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(_BREAK)), F.lit(""))
    head = F.concat(
        F.lit("WARC/1.0" + _BREAK), line("WARC-Type", F.col("type")), line("WARC-Record-ID", F.concat(F.lit("<"), "id", F.lit(">"))),
        line("WARC-Target-URI", F.regexp_replace("uri", r"[\r\n]", "")), line("WARC-Date", F.col("date")),
        line("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(F.col("type") == "revisit", F.lit(
            "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest" + _BREAK)).otherwise(F.lit("")),
        F.when(F.col("type") != "resource", F.lit("Content-Type: application/http; msgtype=response" + _BREAK)).otherwise(F.lit("")),
        line("Content-Length", F.length("content").cast("string")), F.lit(_BREAK))
    (records.select(F.concat(head.cast("binary"), F.col("content")).cast("string").alias("value"))
     .write.option("lineSep", _BREAK * 2).option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path))


def warc_records(content: bytes) -> Iterator[tuple]:
    """(type, id, uri, date, refers_to, digest, content) of each record of a WARC file.

    A record that is cut off gives what is there; one without a valid length is passed over.
    """
    source = _Source(content)
    while source.more():
        head = b"\n" + source.through(b"\r\n\r\n")
        begin = head.rfind(b"\nWARC/")
        lines = head[begin:].decode("utf-8", "replace").split(_BREAK)[1:]
        fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        if begin < 0 or not re.fullmatch("[0-9]+", fields.get("content-length", "")):
            continue
        yield (fields.get("warc-type"), fields.get("warc-record-id", "").strip("<>"), fields.get("warc-target-uri"),
               fields.get("warc-date"), fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
               fields.get("warc-payload-digest", "").removeprefix("sha1:"), source.take(int(fields["content-length"])))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files in ``path``, gzipped or not."""
    def parsed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                yield from _frames(warc_records(bytes(content)), _WARC)
    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parsed, _WARC)
