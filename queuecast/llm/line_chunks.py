"""Line de-duplication over content-defined chunks of whole lines.

A rolling hash over the hashes of two neighbouring lines chooses the lines at
which chunks meet.  The choice depends on those two lines alone, so a passage
is cut alike wherever it stands.  The more words two lines have, the likelier
they end a chunk; from ``CHUNK_WORDS`` on they always do.  Chunks that occur
more than once are compared byte by byte with their first occurrence, grown
line by line both ways, and removed where enough words came together.  Blank
lines play no part; those inside a removed run go with it.
"""

from __future__ import annotations

from collections import defaultdict
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from queuecast import storage
from queuecast.llm import frames

BLANKS = " \t\v\f\r"
CHUNK_WORDS = 10
LEAST_WORDS = 20

_MASK = (1 << 64) - 1
_SOURCE = "digest binary, first_id long, body string, before array<long>, after array<long>"


class Chunks:
    """The lines of a text that hold anything, and where its chunks begin and end (both lines included)."""

    def __init__(self, text: str | None):
        self.lines = (text or "").split("\n")
        self.solid = [at for at, line in enumerate(self.lines) if line.strip(BLANKS)]
        self.texts = [self.lines[at] for at in self.solid]
        self.hashes = [int.from_bytes(blake2b(line.encode(), digest_size=8).digest(), "big", signed=True) for line in self.texts]
        self.words = [len(line.split()) for line in self.texts]
        last = len(self.texts) - 1
        meets = [at for at in range(last + 1) if at in (0, last) or self._ends_chunk(at)]
        self.spans = list(zip(meets, meets[1:]))

    def _ends_chunk(self, at: int) -> bool:
        rolled = (self.hashes[at - 1] * 0x9E3779B97F4A7C15 + self.hashes[at]) * 0xD6E8FEB86659FD93 & _MASK
        return rolled * CHUNK_WORDS < (self.words[at - 1] + self.words[at]) << 64

    def body(self, span: tuple[int, int]) -> str:
        return "\n".join(self.texts[span[0]:span[1] + 1])

    def digests(self) -> list[bytes]:
        return [blake2b(self.body(span).encode(), digest_size=16).digest() for span in self.spans]


def _occurrences(batches):
    for batch in batches:
        found = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            counts: dict[bytes, int] = defaultdict(int)
            for digest in Chunks(text.as_py()).digests():
                counts[digest] += 1
            found += [(digest, doc_id, count) for digest, count in counts.items()]
        digests, ids, counts = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(ids, pa.int64()), pa.array(counts, pa.int64())], ["digest", "doc_id", "n"])


def _first_occurrences(batches):
    """For each wanted chunk: its text and the hashes of the lines up to the ends of the chunks around it."""
    for batch in batches:
        found = []
        for doc_id, text, wanted in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("wanted").to_pylist()):
            chunks, wanted = Chunks(text.as_py()), set(wanted)
            for at, digest in enumerate(chunks.digests()):
                if digest in wanted:
                    wanted.discard(digest)
                    first, last = chunks.spans[at]
                    before = chunks.hashes[chunks.spans[at - 1][0]:first] if at else []
                    after = chunks.hashes[last + 1:chunks.spans[at + 1][1] + 1] if at + 1 < len(chunks.spans) else []
                    found.append((digest, doc_id, chunks.body((first, last)), before, after))
        columns = zip(*found) if found else ((),) * 5
        kinds = (pa.binary(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], ["digest", "first_id", "body", "before", "after"])


def _alike(own: list[int], other: list[int], most: int) -> int:
    """How many leading hashes are equal, up to ``most``."""
    count = 0
    for a, b in zip(own[:max(most, 0)], other):
        if a != b:
            break
        count += 1
    return count


def _repeated_lines(chunks: Chunks, doc_id: int, sources: dict[bytes, dict]) -> set[int]:
    """Positions in the text of all lines in runs that occurred before."""
    copied: dict[int, set[int]] = defaultdict(set)
    kept: dict[bytes, int] = {}
    for (first, last), digest in zip(chunks.spans, chunks.digests()):
        source = sources.get(digest)
        if source is None or source["body"] != chunks.body((first, last)):
            continue
        room = len(chunks.texts)
        if source["first_id"] == doc_id:
            # the first occurrence of all stays, and one that shares a line with it is no second copy
            room = first - kept.setdefault(digest, last) - 1
            if room < 0:
                continue
        back = _alike(chunks.hashes[max(0, first - len(source["before"])):first][::-1], source["before"][::-1], room)
        on = _alike(chunks.hashes[last + 1:last + 1 + len(source["after"])], source["after"], room - back)
        copied[source["first_id"]].update(range(first - back, last + on + 1))
    gone: set[int] = set()
    for lines in copied.values():
        run: list[int] = []
        for at in [*sorted(lines), None]:
            if run and at != run[-1] + 1:
                if sum(chunks.words[n] for n in run) >= LEAST_WORDS:
                    gone.update(range(chunks.solid[run[0]], chunks.solid[run[-1]] + 1))
                run = []
            run.append(at)
    return gone


def _cutter(sources: str):
    """Removes the repeated lines that the column ``sources`` leads to, and that column."""
    def cut(batches):
        for batch in batches:
            texts, counts = [], []
            for doc_id, text, found in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column(sources).to_pylist()):
                text, gone = text.as_py(), ()
                if found and text:
                    chunks = Chunks(text)
                    gone = _repeated_lines(chunks, doc_id, {source["digest"]: source for source in found})
                    text = "\n".join(line for at, line in enumerate(chunks.lines) if at not in gone) if gone else text
                texts.append(text)
                counts.append(len(gone))
            out = frames.batch_with(batch, {"text": pa.array(texts, pa.string()), "n_removed_lines": pa.array(counts, pa.int64())})
            yield out.select([name for name in out.schema.names if name != sources])
    return cut


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """Remove runs of two or more lines and ``LEAST_WORDS`` words that occurred before, by ``doc_id`` and then by place.

    Returns all columns of ``docs``, with the remaining ``text`` and
    ``n_removed_lines`` (replacing a column of that name) behind the others.
    The first occurrence always stays, and so do shorter runs, such as closing
    brackets.  A run of short lines is found if a whole chunk lies in it, which
    is certain for two lines of ``CHUNK_WORDS`` words each.  Texts without a
    repeated run, null ones included, come back unchanged; rows that share an
    id are versions of one document and keep what it holds first; a row without
    an id neither loses nor claims a run.
    """
    folder = storage.new_run_dir(docs.sparkSession, "line_chunks")
    known = docs.select("doc_id", "text").where("doc_id is not null")
    places = storage.write_table(known.mapInArrow(_occurrences, "digest binary, doc_id long, n long"), f"{folder}/places")
    repeated = places.groupBy("digest").agg(F.sum("n").alias("total"), F.min("doc_id").alias("first_id")).where("total > 1").select("digest", "first_id")
    found = storage.write_table(places.join(repeated, "digest"), f"{folder}/found")
    wanted = found.where("doc_id = first_id").groupBy("doc_id").agg(F.collect_list("digest").alias("wanted"))
    firsts = known.join(wanted, "doc_id").select("doc_id", "text", "wanted").mapInArrow(_first_occurrences, _SOURCE)
    # versions of one document may each hold a chunk first
    sources = storage.write_table(firsts.groupBy("digest").agg(F.min(F.struct("first_id", "body", "before", "after")).alias("source")), f"{folder}/sources")
    copies = found.where("doc_id != first_id or n > 1").select("doc_id", "digest").join(sources, "digest")
    column = "_sources"
    while column in docs.columns:
        column += "_"
    removals = copies.groupBy("doc_id").agg(F.collect_list(F.struct("digest", "source.*")).alias(column))
    return docs.join(removals, "doc_id", "left").select(*docs.columns, column).mapInArrow(
        _cutter(column), frames.schema_with(docs, "text string, n_removed_lines long"))
