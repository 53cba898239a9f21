"""Documents whose word n-grams are nearly the same, as connected components.

The join is exact.  Under any fixed order of all n-grams, two sets with a
Jaccard similarity of at least t share one of their first n-grams, where a set
of n has ``n - ceil(t n) + 1`` first ones.  Candidates must share one under
each of several orders; what is left is compared in full.

Groups of copies need no pairs of all their members.  Equal sets are one set.
Sets that share too few of their first n-grams with any other set drop out.
The rest is first tied to the most typical set of each group and then to its
nearest sets; only pairs that this leaves in different components are looked
at one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquaflow.llm.links import components
from aquaflow.llm.shared import perhaps_among, stored
from aquaflow.llm.textbytes import byte_array, mix, ragged, shingles, steps
from aquaflow.session import importable_on_workers

#: Seeds of the global orders; the first one deals the sets out.
ORDERS = (0, 1, 2)
#: More first n-grams, as a percentage of the set, that a set needs a partner for.
MORE = 8
#: 64-bit words of a set's parity bits.
PARITY = 16
#: Sets from this size on also have wide parity bits.  Unlike sets differ in about half of their bits, which tells them
#: apart up to some 2,300 n-grams with short bits and 27,000 with wide ones; beyond, the other filters do.
LONG, WIDE = 1600, 192
#: Sets of one n-gram that are compared in one place; larger groups are cut in blocks.
BLOCK = 2048
#: Pairs of one step, which keeps each set's nearest partner, and pairs whose bits are held at once.
STEP_PAIRS, HELD_PAIRS = 1 << 20, 1 << 16


def least_overlap(n, percent: int):
    """N-grams that a set of ``n`` has in common with any set it links with."""
    return (percent * n + 99) // 100


def first_tokens(tokens: np.ndarray, order: int, count: int) -> np.ndarray:
    """The first ``count`` n-grams under an order."""
    if count >= len(tokens):
        return tokens
    return tokens[np.argpartition(mix(tokens, order + 11), count - 1)[:count]]


def parity_bits(tokens: np.ndarray, size: int = PARITY) -> np.ndarray:
    """Bits that tell apart sets: each n-gram flips one, so two sets differ in at
    least as many n-grams as bits."""
    flips = np.bincount((tokens >> np.uint64(40)).astype(np.int64) % (64 * size), minlength=64 * size) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.uint64)


def _set_id(tokens: np.ndarray) -> int:
    with np.errstate(over="ignore"):
        return int((mix(tokens, 7).sum(dtype=np.uint64) + np.uint64(len(tokens))).view(np.int64))


def token_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``set_id``, ``n`` and the first n-grams of every document."""
    def run(batches):
        for batch in batches:
            data, offsets = byte_array(batch.column(2))
            for a, b in steps(offsets):
                sets = shingles(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], words)
                n = np.array([len(s) for s in sets])
                first = [first_tokens(s, 0, len(s) - least_overlap(len(s), percent) + 1 + len(s) * MORE // 100) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], batch.column(1)[a:b], pa.array([_set_id(s) for s in sets], pa.int64()),
                     pa.array(n, pa.int64()), ragged(first, pa.int64())], ["doc_id", "text_key", "set_id", "n", "first"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        run, "doc_id long, text_key long, set_id long, n long, first array<long>")


def _partnered(sets: DataFrame, percent: int) -> DataFrame:
    """Sets that may have a partner, with the share of their first n-grams that
    other sets have too (``typical``).

    N-grams are dealt out by value in packed arrays.  Those that a task sees in
    several sets are settled there and only mentioned, so that an n-gram of a
    third of all documents fills no bucket.  A set counted twice only stays.
    """
    buckets = 2 * int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches):
        for batch in batches:
            lists = batch.column(1)
            token = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            owner = np.repeat(batch.column(0).to_numpy(), lists.value_lengths().to_numpy())
            order = np.lexsort((owner, token))
            token, owner = token[order], owner[order]
            new = np.ones(len(token), bool)
            new[1:] = (token[1:] != token[:-1]) | (owner[1:] != owner[:-1])
            token, owner = token[new], owner[new]
            start = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]])) if len(token) else np.zeros(0, int)
            size = np.diff(np.append(start, len(token)))
            shared, rank = np.repeat(size > 1, size), np.arange(len(token)) - np.repeat(start, size)
            done, counts = np.unique(owner[shared], return_counts=True)
            send = ~shared | (rank < 2)
            token, owner = token[send], owner[send]
            bucket = (mix(token, 3) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            token, owner, bucket = token[order], owner[order], bucket[order]
            cut = np.searchsorted(bucket, np.arange(buckets + 1))
            rows = [(k, token[a:b].tobytes(), owner[a:b].tobytes()) for k, (a, b) in
                    enumerate(zip(cut[:-1].tolist(), cut[1:].tolist(), strict=True)) if b > a]
            if len(done):
                rows.append((int(done[0]) % buckets, None, np.stack([done, counts]).tobytes()))
            if rows:
                k, t, o = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(k, pa.int64()), pa.array(t, pa.binary()), pa.array(o, pa.binary())],
                                                 ["bucket", "tokens", "owners"])

    def count(table):
        tokens, owners, ids, counts = [], [], [], []
        for t, o in zip(table["tokens"].to_pylist(), table["owners"].to_pylist(), strict=True):
            if t is None:
                done = np.frombuffer(o, np.int64).reshape(2, -1)
                ids.append(done[0])
                counts.append(done[1])
            else:
                tokens.append(np.frombuffer(t, np.uint64))
                owners.append(np.frombuffer(o, np.int64))
        if tokens:
            token, owner = np.concatenate(tokens), np.concatenate(owners)
            order = np.lexsort((owner, token))
            token, owner = token[order], owner[order]
            new = np.ones(len(token), bool)
            new[1:] = (token[1:] != token[:-1]) | (owner[1:] != owner[:-1])
            token, owner = token[new], owner[new]
            same = np.concatenate([[False], token[1:] == token[:-1], [False]])
            found, times = np.unique(owner[same[1:] | same[:-1]], return_counts=True)
            ids.append(found)
            counts.append(times)
        return pa.table({"set_id": pa.array(np.concatenate(ids), pa.int64()), "shared": pa.array(np.concatenate(counts), pa.int64())})

    found = (sets.where("n > 0").select("set_id", "first").mapInArrow(deal, "bucket long, tokens binary, owners binary")
             .groupBy("bucket").applyInArrow(count, "set_id long, shared long"))
    known = (sets.where("n > 0").select("set_id", "n", F.size("first").alias("k"), F.struct("doc_id", "text_key").alias("row"))
             .groupBy("set_id").agg(F.min("n").alias("n"), F.min("k").alias("k"), F.min("row").alias("row")))
    needed = 1 + F.floor(F.floor((F.col("n") * percent + 99) / 100) * MORE / 100)
    return (found.groupBy("set_id").agg(F.sum("shared").alias("shared")).join(known, "set_id").where(F.col("shared") >= needed)
            .select("row.doc_id", "row.text_key", "set_id", F.least(F.lit(1.0), F.col("shared") / F.col("k")).alias("typical")))


def _full_sets(docs: DataFrame, chosen: DataFrame, words: int, percent: int) -> DataFrame:
    """All n-grams of the chosen sets, their first ones under each order and their parity bits."""
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    texts = perhaps_among(keyed, chosen, "doc_id", "text_key").alias("d").join(
        chosen.alias("c"), F.expr("d.text_key = c.text_key AND d.doc_id <=> c.doc_id")).select("set_id", "typical", "text")

    def run(batches):
        for batch in batches:
            data, offsets = byte_array(batch.column(2))
            for a, b in steps(offsets):
                sets = shingles(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], words)
                firsts = [ragged([first_tokens(s, k, len(s) - least_overlap(len(s), percent) + 1) for s in sets], pa.int64())
                          for k in ORDERS]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], batch.column(1)[a:b], pa.array([len(s) for s in sets], pa.int64()),
                     ragged(sets, pa.int64()), *firsts, ragged([parity_bits(s) for s in sets], pa.int64()),
                     ragged([parity_bits(s, WIDE) if len(s) >= LONG else s[:0] for s in sets], pa.int64())],
                    ["set_id", "typical", "n", "tokens", *(f"first{k}" for k in ORDERS), "bits", "wide"])

    return texts.mapInArrow(run, "set_id long, typical double, n long, tokens array<long>, "
                            + ", ".join(f"first{k} array<long>" for k in ORDERS) + ", bits array<long>, wide array<long>")


def _may_link(n: Column, m: Column, differing: Column, percent: int) -> Column:
    """Sizes and parity bits rule out a link when this is false."""
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (differing * (100 + percent) <= (n + m) * (100 - percent))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int, bits: str = "bits") -> DataFrame:
    """The pairs (``a``, ``b``) that link: cheap filters first, then the other
    orders' first n-grams, then all n-grams.  ``bits`` is ``wide`` for pairs that
    have passed the filter on the short parity bits.

    Each filter fetches its columns only for sets that are still in a pair.
    """
    def with_sides(pairs, *columns):
        ids = pairs.select(F.col("a").alias("set_id")).unionByName(pairs.select(F.col("b").alias("set_id")))
        asked = perhaps_among(sets.select("set_id", *columns), ids, "set_id")
        for name in ("a", "b"):
            pairs = pairs.join(asked.select(F.col("set_id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns)), name)
        return pairs

    def differing(bits):
        flips = F.zip_with(f"{bits}_a", f"{bits}_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
        return F.aggregate(flips, F.lit(0), lambda so_far, x: so_far + F.coalesce(x, F.lit(0)))

    others = [f"first{k}" for k in ORDERS[1:]]
    share = F.lit(True)
    for c in others:
        share &= F.arrays_overlap(f"{c}_a", f"{c}_b")
    both_long = (F.size("wide_a") > 0) & (F.size("wide_b") > 0)
    short = F.lit(0) if bits == "wide" else differing("bits")
    alike = _may_link(F.col("n_a"), F.col("n_b"), F.when(both_long, differing("wide")).otherwise(short), percent)
    both = F.size(F.array_intersect("tokens_a", "tokens_b"))
    link = 100 * both >= percent * (F.size("tokens_a") + F.size("tokens_b") - both)
    pairs = stored(pairs, "pairs")
    for columns, passes in ((["n", *{bits, "wide"}], alike), (others, share), (["tokens"], link)):
        if pairs.isEmpty():
            break
        pairs = stored(with_sides(pairs, *columns).where(passes).select("a", "b"), "pairs")
    return pairs


def _unlinked_pairs(postings: DataFrame, sets: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs of sets in different components that share an n-gram and pass the
    filters on sizes and parity bits; with ``nearest`` only each set's pair with
    the fewest differing bits.

    ``postings`` has ``token``, ``set_id`` and ``component``.  Groups of more than
    BLOCK sets are listed first; their blocks meet in pairs, each in a place of
    its own.
    """
    large = (postings.groupBy("token").count().where(F.col("count") > BLOCK)
             .select("token", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("set_id"), blocks).cast("int")
    dealt = (postings.join(stored(large, "large-groups"), "token", "left").join(sets.select("set_id", "n", "bits"), "set_id")
             .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("token", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "own", "set_id", "component", "n", "bits"))

    def pairs(rows: pa.Table):
        key = [rows[c].to_numpy() for c in ("token", "low", "high")]
        new = np.ones(rows.num_rows, bool)
        new[1:] = np.any([k[1:] != k[:-1] for k in key], 0)
        start = np.flatnonzero(new)
        end = np.repeat(np.append(start[1:], rows.num_rows), np.diff(np.append(start, rows.num_rows)))
        ids, part, n, own = (rows[c].to_numpy() for c in ("set_id", "component", "n", "own"))
        across = (key[1] != key[2])
        bits = rows["bits"].combine_chunks().flatten().to_numpy(zero_copy_only=False).view(np.uint64).reshape(-1, PARITY)
        times = end - np.arange(rows.num_rows) - 1
        total, a = np.concatenate([[0], np.cumsum(times)]), 0
        while a < rows.num_rows:
            b = max(a + 1, int(np.searchsorted(total, total[a] + STEP_PAIRS, "right")) - 1)
            t = times[a:b]
            left = np.repeat(np.arange(a, b), t)
            right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(t) - t, t)
            small, large = np.minimum(n[left], n[right]), np.maximum(n[left], n[right])
            keep = (part[left] != part[right]) & (100 * small >= percent * large) & (~across[left] | (own[left] != own[right]))
            left, right = left[keep], right[keep]
            differing = np.concatenate([
                np.bitwise_count(bits[left[k:k + HELD_PAIRS]] ^ bits[right[k:k + HELD_PAIRS]]).sum(1, dtype=np.int64)
                for k in range(0, max(1, len(left)), HELD_PAIRS)])
            keep = differing * (100 + percent) <= (n[left] + n[right]) * (100 - percent)
            left, right, differing = left[keep], right[keep], differing[keep]
            if nearest and len(left):
                one, other = np.concatenate([left, right]), np.concatenate([right, left])
                order = np.lexsort((ids[other], np.concatenate([differing, differing]), one))
                one, other = one[order], other[order]
                best = np.concatenate([[True], one[1:] != one[:-1]])
                left, right = one[best], other[best]
            yield np.minimum(ids[left], ids[right]), np.maximum(ids[left], ids[right])
            a = b

    def run(batches):
        waiting = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch]) if waiting is None else pa.concat_tables([waiting, pa.Table.from_batches([batch])])
            last = [rows[c][-1].as_py() for c in ("token", "low", "high")]
            same = np.all([rows[c].to_numpy() == v for c, v in zip(("token", "low", "high"), last, strict=True)], 0)
            whole = rows.num_rows - int(same.sum())
            waiting = rows.slice(whole)
            if whole:
                yield from unique(rows.slice(0, whole))
        if waiting is not None:
            yield from unique(waiting)

    def unique(rows):
        found = [np.stack(p, 1) for p in pairs(rows)]
        found = np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    return (dealt.repartition("token", "low", "high").sortWithinPartitions("token", "low", "high")
            .mapInArrow(run, "a long, b long").distinct())


def _open_postings(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """Those ``postings`` (``token``, ``set_id``) whose n-gram occurs in sets of
    different components, with each set's component.

    Of n-grams that occur in the very same sets, as those of one shared passage
    often do, one stands for all: they would bring together the same pairs.
    """
    part = postings.join(groups.withColumnRenamed("id", "set_id"), "set_id", "left").select(
        "token", "set_id", F.coalesce("component", "set_id").alias("component"))
    same_sets = {"k": F.count("*"), "one": F.bit_xor(F.xxhash64("set_id")), "two": F.bit_xor(F.xxhash64("set_id", F.lit(1)))}
    mixed = (part.groupBy("token").agg(F.min("component").alias("x"), F.max("component").alias("y"),
                                       *(v.alias(k) for k, v in same_sets.items()))
             .where("x != y").groupBy(*same_sets).agg(F.min("token").alias("token")).select("token"))
    return stored(part.join(mixed, "token"), "open-shingles")


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``n`` and ``component`` of every row: a number
    that linked rows share; rows without shingles have a null one."""
    importable_on_workers(docs.sparkSession)
    sets = stored(token_sets(docs, words, percent), "shingle-sets")
    chosen = stored(_partnered(sets, percent), "partnered-sets")
    full = stored(_full_sets(docs, chosen, words, percent), "full-sets")

    postings = full.select(F.explode(f"first{ORDERS[0]}").alias("token"), "set_id", "typical")
    hub = F.max(F.struct("typical", "set_id"))
    hubs = postings.groupBy("token").agg(hub.alias("hub"), F.count("*").alias("k")).where("k > 1").select("token", "hub.set_id")
    tied = (postings.select("token", F.col("set_id").alias("a")).join(hubs.withColumnRenamed("set_id", "b"), "token")
            .where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    groups = components(_verified(tied, full, percent))
    for nearest in (True, False):
        # Components only grow together, so n-grams of one component are settled for good.
        postings = _open_postings(postings.select("token", "set_id"), groups)
        more = _verified(_unlinked_pairs(postings, full, percent, nearest), full, percent, "wide")
        if not more.isEmpty():
            groups = components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more))

    named = sets.select("doc_id", "text_key", "n", "set_id").join(groups.withColumnRenamed("id", "set_id"), "set_id", "left")
    return named.select("doc_id", "text_key", "n", F.when(F.col("n") > 0, F.coalesce("component", "set_id")).alias("component"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Two documents link when ``100 * common >= percent * all`` for their sets of
    ``words``-word shingles, A-Z in lower case.  A text with fewer words is one
    shingle; null texts and texts without words have none and link with
    nothing.  ``component_id`` is the smallest ``doc_id`` reachable by links;
    rows without ``doc_id`` link too but never name a component, so one alone
    has null.  Rows that share a ``doc_id`` are judged by their own texts.
    """
    named = _grouped(docs, words, percent)
    least = named.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("least"))
    return named.join(least, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))


def first_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, with all columns, less all but one of each group of
    near-duplicates: the one with the smallest ``doc_id`` stays.

    Texts without words are no duplicates, but a row that repeats another's id
    and text stays once.
    """
    named = _grouped(docs, words, percent)
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    kept = (named.where("n > 0").groupBy("component").agg(F.min(row).alias("row")).select("row.doc_id", "row.text_key")
            .unionByName(named.where("n = 0").select("doc_id", "text_key").distinct()))
    packed = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"), F.struct("*").alias("row"))
    found = packed.join(kept, F.expr("key = text_key AND id <=> doc_id"), "left_semi")
    return found.dropDuplicates(["id", "key"]).select("row.*")
