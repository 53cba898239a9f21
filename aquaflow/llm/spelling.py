"""Words that differ by one letter, grouped under their most usual spelling.

One inserted, deleted or replaced letter changes how often the letters of each
group occur in a word by at most one too many and one too few.  Words are dealt
out by their counts of four wide letter groups.  In each place a trie arranges
them by their counts of narrow groups, one after the other; the search goes
down it depth first with all words that still have a surplus and a deficit to
spend, and compares letters only at the leaves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquaflow.llm.shared import stored
from aquaflow.llm.textbytes import ragged

#: Letters of one run; each is one byte in Latin-1.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Letter groups: a letter belongs to the narrow group code % NARROW and the wide group code % WIDE.
NARROW, WIDE = 24, 4
#: What a word is in a place: an entry of the trie, or a query from the same place, with
#: one letter more than the entries, or of their length from another place.
ENTRY, OWN, LONGER, OTHER = range(4)
#: Words of one place that one trie holds; more are dealt to several tries.
BLOCK = 200_000
#: Words that a leaf holds, pairs that are compared at once, and letters compared as a table.
LEAF, STEP, TABLE = 12, 1 << 18, 32


def lower_ascii(word: Column) -> Column:
    """A-Z in lower case; other letters stay."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(word.rlike("[A-Z]"), F.translate(word, upper, upper.lower())).otherwise(word)


def word_counts(docs: DataFrame, dropped: int | None = None, shortest: int = 5, fewest: int = 3) -> DataFrame:
    """``word`` and ``n`` of all runs of letters with at least ``shortest`` letters
    that occur ``fewest`` times or more, A-Z in lower case.

    With ``dropped``, runs of a document lose one letter each, as if mistyped,
    where that number divides the CRC-32 of ``doc_id:run``.
    """
    word = F.col("word")
    runs = docs.select(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":")).alias("of"),
                       F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    runs = runs.select("of", lower_ascii(word).alias("word"))
    if dropped:
        runs = runs.select("word", F.crc32(F.concat("of", "word").cast("binary")).alias("h"))
        place = (F.col("h") % F.length("word")).cast("int")
        shorter = F.concat(F.substring(word, F.lit(1), place), F.substring(word, place + 2, F.length("word")))
        runs = runs.select(F.when(F.col("h") % dropped == 0, shorter).otherwise(word).alias("word"))
    return runs.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= fewest)


class Words:
    """Words as bytes, with their letter-group counts."""

    def __init__(self, letters: pa.Array, n: np.ndarray):
        self.letters, self.n = letters, n
        self.size = pa.compute.binary_length(letters).to_numpy().astype(np.int64)
        flat = np.frombuffer(b"".join(letters.to_pylist()), np.uint8)
        owner = np.repeat(np.arange(len(letters)), self.size)
        self.counts = np.bincount(owner * NARROW + flat % NARROW, minlength=len(letters) * NARROW).reshape(-1, NARROW).astype(np.int32)
        place = np.arange(len(flat)) - np.repeat(np.cumsum(self.size) - self.size, self.size)
        self.table = np.zeros((len(letters), TABLE), np.uint8)
        self.table[owner[place < TABLE], place[place < TABLE]] = flat[place < TABLE]


def one_letter_apart(longer: bytes, other: bytes) -> bool:
    """Whether words of equal length differ in one place, or the longer one has one letter more."""
    k = next((k for k, (a, b) in enumerate(zip(longer, other, strict=False)) if a != b), len(other))
    return longer != other and longer[k + 1:] == other[k + (len(longer) == len(other)):]


class Trie:
    """Words by their counts of one letter group after the other, the most telling group first."""

    def __init__(self, words: Words):
        self.words = words
        self.groups = np.argsort(-words.counts.var(0), kind="stable")
        counts = words.counts[:, self.groups]
        self.order = np.lexsort(counts.T[::-1])
        self.counts = counts[self.order]

    def leaves(self, queries: Words, more: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of queries and words that the counts allow.  A query that is one
        letter longer (``more``) has a surplus of one to spend, the others a
        surplus and a deficit."""
        asked = queries.counts[:, self.groups]
        todo = [(0, len(self.order), 0, np.arange(len(more)), np.ones(len(more), np.int32), np.where(more, 0, 1).astype(np.int32))]
        while todo:
            a, b, level, alive, surplus, deficit = todo.pop()
            if b - a <= LEAF or level == NARROW:
                yield np.repeat(alive, b - a), np.tile(self.order[a:b], len(alive))
                continue
            column, count = self.counts[a:b, level], asked[alive, level]
            cut = [0, *(np.flatnonzero(column[1:] != column[:-1]) + 1).tolist(), b - a]
            for x, y in zip(cut[:-1], cut[1:], strict=True):
                extra = count - column[x]
                fits = np.flatnonzero((extra <= surplus) & (-extra <= deficit))
                if len(fits):
                    extra = extra[fits]
                    todo.append((a + x, a + y, level + 1, alive[fits], surplus[fits] - np.maximum(extra, 0),
                                 deficit[fits] - np.maximum(-extra, 0)))

    def near(self, queries: Words, more: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a query and a word that are one letter apart."""
        waiting, size = [], 0
        for pair in self.leaves(queries, more):
            waiting.append(pair)
            size += len(pair[0])
            if size >= STEP:
                yield self._compared(queries, *map(np.concatenate, zip(*waiting, strict=True)))
                waiting, size = [], 0
        if waiting:
            yield self._compared(queries, *map(np.concatenate, zip(*waiting, strict=True)))

    def _compared(self, queries: Words, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        more = queries.size[left] - self.words.size[right]
        keep = (more == 0) | (more == 1)
        left, right, more = left[keep], right[keep], more[keep]
        a, b = queries.table[left], self.words.table[right]
        differs = a != b
        same = (more == 0) & (differs.sum(1) == 1)
        one = np.flatnonzero(more == 1)
        first = differs[one].argmax(1)
        moved = (a[one, 1:] != b[one, :-1])[:, ::-1]
        last = np.where(moved.any(1), TABLE - 2 - moved.argmax(1), -1)
        same[one] = last < first
        for k in np.flatnonzero(queries.size[left] > TABLE):
            same[k] = one_letter_apart(queries.letters[left[k]].as_py(), self.words.letters[right[k]].as_py())
        return left[same], right[same]


def _dealt(words: DataFrame) -> DataFrame:
    """Every word once as an entry of its place and as a query of all places that
    can hold a near word that is shorter or, of equal length, in a place that
    comes no later."""
    step = np.eye(WIDE, dtype=np.int64)
    moves = [(ENTRY, 0 * step[0]), (OWN, 0 * step[0])] + [(LONGER, -one) for one in step] + [
        (OTHER, step[a] - step[b]) for a in range(WIDE) for b in range(a)]

    def run(batches):
        for batch in batches:
            found = Words(batch.column(0), batch.column(1).to_numpy())
            wide = found.counts.reshape(len(found.n), NARROW // WIDE, WIDE).sum(1)
            for kind, move in moves:
                place = wide + move
                rows = np.flatnonzero((place >= 0).all(1))
                yield pa.RecordBatch.from_arrays(
                    [ragged(list(place[rows]), pa.int64()), pa.array(np.full(len(rows), kind)),
                     found.letters.take(pa.array(rows)), pa.array(found.n[rows])], ["place", "kind", "letters", "n"])

    return words.select(F.encode("word", "ISO-8859-1").alias("letters"), "n").mapInArrow(
        run, "place array<long>, kind long, letters binary, n long")


def near_words(words: DataFrame) -> DataFrame:
    """For words (``word``, ``n``) with near ones: ``word``, ``n_near`` and ``best``,
    the near word of largest ``n`` (``best.n``, ``best.word``), the first in
    code-point order among equals."""
    dealt = stored(_dealt(words), "dealt-words")
    blocks = dealt.where(F.col("kind") == ENTRY).groupBy("place").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.array(F.pmod(F.xxhash64("letters"), F.col("blocks")).cast("int"))
    dealt = dealt.join(blocks, "place").withColumn(
        "block", F.explode(F.when(F.col("kind") == ENTRY, own).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1))))
    dealt = dealt.select(F.xxhash64("place", "block").alias("place"), "kind", "letters", "n")

    def run(batches):
        held, entries, trie = None, [], None
        for batch in batches:
            place, entry = batch.column(0).to_numpy(), batch.column(1).to_numpy() == ENTRY
            cut = [0, *(np.flatnonzero((place[1:] != place[:-1]) | (entry[1:] != entry[:-1])) + 1).tolist(), len(place)]
            for a, b in zip(cut[:-1], cut[1:], strict=True):
                if a == b:
                    continue
                if place[a] != held:
                    held, entries, trie = place[a], [], None
                _, kind, letters, n = batch.slice(a, b - a).columns
                if entry[a]:
                    entries.append((letters, n.to_numpy()))
                elif entries:
                    if trie is None:
                        trie = Trie(Words(pa.concat_arrays([e[0] for e in entries]), np.concatenate([e[1] for e in entries])))
                    yield from both_ways(trie, Words(letters, n.to_numpy()), kind.to_numpy())

    def both_ways(trie, queries, kind):
        for left, right in trie.near(queries, kind == LONGER):
            x, y = queries.letters.take(pa.array(left)), trie.words.letters.take(pa.array(right))
            # Two words of one place find each other twice.
            once = pa.array((kind[left] != OWN) | pa.compute.less(x, y).to_numpy(zero_copy_only=False))
            x, y, n, m = (v.filter(once) for v in (x, y, pa.array(queries.n[left]), pa.array(trie.words.n[right])))
            yield pa.RecordBatch.from_arrays([pa.concat_arrays(v) for v in ([x, y], [y, x], [m, n])], ["letters", "near", "n"])

    pairs = dealt.repartition("place").sortWithinPartitions("place", "kind").mapInArrow(run, "letters binary, near binary, n long")
    first = F.min(F.struct((-F.col("n")).alias("less"), "near"))
    return (pairs.groupBy("letters").agg(F.count("*").alias("n_near"), first.alias("best"))
            .select(F.decode("letters", "ISO-8859-1").alias("word"), "n_near",
                    F.struct((-F.col("best.less")).alias("n"), F.decode("best.near", "ISO-8859-1").alias("word")).alias("best")))


def variants(words: DataFrame, factor: int = 2) -> DataFrame:
    """Every word with its usual spelling.

    ``words`` has distinct words and how often they occur (``word``, ``n``), as
    :func:`word_counts` returns them.  ``form`` is the near word of largest
    ``n``, the first in code-point order among equals, if that is at least
    ``factor`` times the word's own; else null.  ``root`` is where forms lead
    to in the end, the word itself without one.  ``n_near`` counts all near
    words and ``form_n`` is the form's ``n``.  An empty table gives an empty one.
    """
    words = stored(words.select("word", "n"), "words")
    near = near_words(words).withColumnRenamed("word", "_of")
    found = words.join(near, F.col("word") == F.col("_of"), "left")
    usual = F.col("best.n") >= factor * F.col("n")
    found = stored(found.select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                                F.when(usual, F.col("best.word")).alias("form"), F.when(usual, F.col("best.n")).alias("form_n")), "forms")
    # Each step doubles the way that a word has gone; counts at least double from form to form, so few are needed.
    way = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        way = stored(way, "roots")
        on = way.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if way.join(on, "root").isEmpty():
            break
        way = way.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return found.join(way, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
