"""Mixing sources to target weights in an evenly spread order.

Every source's documents are shuffled and their words cut into blocks of equal
size.  A schedule of slots draws from the sources: the van der Corput sequence
(bits of 0, 1, 2, ... reversed) visits each integer below the number of slots
once, and the sources' slot counts, laid end to end, say whose slot it is.  So
any stretch of the schedule holds the sources in nearly their shares, and every
source gets exactly its number of slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquaflow.llm.running import running_sum
from aquaflow.llm.shared import stored

WEIGHTS = (5, 2, 1)
BLOCK_WORDS = 2048
#: Documents and slots of one chunk of a running sum.
CHUNK = 50_000


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: list[int], weights: list[float], share: float = 1.5, most: float = 2.0) -> list[float]:
    """Words each source gives: ``share`` times all words, dealt by weight.

    A source stops at ``most`` times its own size; what it can't give is dealt
    to the others by weight, until no source is above its limit.
    """
    out, left, open_ = [0.0] * len(sizes), share * sum(sizes), set(range(len(sizes)))
    while open_:
        total = sum(weights[k] for k in open_)
        over = {k for k in open_ if left * weights[k] / total >= most * sizes[k]}
        if not over:
            for k in open_:
                out[k] = left * weights[k] / total
            break
        for k in over:
            out[k] = most * sizes[k]
        left -= sum(out[k] for k in over)
        open_ -= over
    return out


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
        block_words: int = BLOCK_WORDS, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of ``docs`` (``doc_id``, ``text``, ``source``).

    Sources in the order of their names' code points, null last, weigh
    ``weights`` in turn.  Returns two tables.  The first has a row per document:
    ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``
    (its source's words in the mix), ``taken`` (its own words in the mix,
    repeats counted, ``most`` times its size at most) and ``first_slot`` (null
    if none is taken).  The second has a row per slot of the schedule:
    ``slot``, ``source``, ``pass``, ``block`` and ``words``.  Documents without
    words take no part; rows that share a ``doc_id`` are documents of their
    own.  Reruns give the same mix.
    """
    drawn, slots = _drawn(docs, weights, share, most, block_words, seed)
    columns = ["row", "doc_id", "source", "size", "source_size", "target"]
    words = F.col("end") - F.col("start")
    plan = drawn.groupBy(*columns).agg(F.coalesce(F.sum(F.when(words > 0, words)), F.lit(0)).alias("taken"),
                                       F.min(F.when(words > 0, F.col("slot"))).alias("first_slot"))
    return plan.drop("row"), slots


def mixed_sequence(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
                   block_words: int = BLOCK_WORDS, seed: int = 17) -> DataFrame:
    """The words of :func:`mix` in their order: by ``slot``, then ``place``.

    Each row is a stretch of one document: ``doc_id``, ``source``, and its
    words from ``start`` up to ``end``, counted from 0.  ``place`` is the number
    of words before it in the slot.
    """
    drawn = _drawn(docs, weights, share, most, block_words, seed)[0].where("end > start")
    return drawn.select("slot", "place", "doc_id", "source", "start", "end")


def _drawn(docs: DataFrame, weights: tuple[float, ...], share: float, most: float, block_words: int,
           seed: int) -> tuple[DataFrame, DataFrame]:
    """Each document's part of each slot that draws on one of its blocks, and the slots.

    A block that no slot draws has a row without ``slot``, ``start`` and ``end``.
    Only one row per source goes to the driver; sources are the few origins
    that weights are given for.
    """
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), order.alias("at"),
                        F.monotonically_increasing_id().alias("row"))
    sized = stored(sized, "mixture-sizes")
    rows = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect()
    rows = sorted(rows, key=lambda r: (r["source"] is None, r["source"] or ""))
    goals = targets([r["size"] for r in rows], [weights[k % len(weights)] for k in range(len(rows))], share, most)

    plan, first = [], 0
    for row, goal in zip(rows, goals, strict=True):
        words, size = round(goal), row["size"]
        passes, rest = divmod(words, size) if size else (0, 0)
        blocks = -(-size // block_words)
        slots = passes * blocks + -(-rest // block_words)
        plan.append((len(plan), row["source"], size, goal, words, blocks, first, slots))
        first += slots
    spark = docs.sparkSession
    sources = spark.createDataFrame(plan, "owner int, source string, source_size long, target double, words long, blocks long, "
                                          "first long, slots long")
    slots = _schedule(sources, [p[6] for p in plan], first, block_words)

    known = sized.alias("d").join(sources.alias("s"), F.expr("d.source <=> s.source")).select("d.*", "source_size", "target")
    chunks = max(1, sum(r["docs"] for r in rows) // CHUNK)
    placed = running_sum(known, ["source"], F.floor(F.col("at") / F.lit(2.0 ** 64 / chunks)), [F.col("at"), F.col("row")],
                         "size", "begin")
    span = F.sequence(F.floor(F.col("begin") / block_words),
                      F.floor((F.col("begin") + F.greatest("size", F.lit(1)) - 1) / block_words))
    pieces = placed.withColumn("block", F.explode(span))
    on = F.expr("p.source <=> r.source AND p.block = r.block")
    low = F.greatest("begin", F.col("p.block") * block_words)
    high = F.least(F.col("begin") + F.col("size"), F.col("p.block") * block_words + F.col("words"))
    taken = F.col("slot").isNotNull()
    kept = [f"p.{c}" for c in ("row", "doc_id", "source", "size", "source_size", "target")]
    drawn = pieces.alias("p").join(slots.alias("r"), on, "left").select(
        *kept, "slot", (low - F.col("p.block") * block_words).alias("place"),
        F.when(taken, low - F.col("begin")).alias("start"), F.when(taken, high - F.col("begin")).alias("end"))
    return drawn, slots


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` as often as :func:`mix` takes them.

    Documents stay whole: one that the end of its source's share cuts stays
    when at least half of its words were drawn.
    """
    plan = mix(docs, **settings)[0].where("size > 0")
    times = plan.groupBy("doc_id").agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("_times"))
    packed = docs.select(F.col("doc_id").alias("_id"), F.struct("*").alias("row"))
    copies = packed.join(times, F.col("_id").eqNullSafe(F.col("doc_id")))
    return copies.where("_times > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("_times")))).select("row.*")


def _schedule(sources: DataFrame, bounds: list[int], slots: int, block_words: int) -> DataFrame:
    """The slots in their order, each with its source's next block; ``bounds`` has
    each source's first point."""
    spark = sources.sparkSession
    bits = max(1, (slots - 1).bit_length())
    reverse = F.conv(F.reverse(F.lpad(F.bin("k"), bits, "0")), 2, 10).cast("long")
    points = spark.range(1 << bits).withColumnRenamed("id", "k").withColumn("point", reverse).where(F.col("point") < slots)
    owner = F.size(F.filter(F.array(*(F.lit(b) for b in bounds)), lambda b: b <= F.col("point"))) - 1
    own = points.withColumn("owner", owner).join(sources, "owner")
    own = running_sum(own.withColumn("one", F.lit(1)), ["source"], F.floor(F.col("k") / CHUNK), [F.col("k")], "one", "rank")
    turn, block = F.floor(F.col("rank") / F.col("blocks")), F.col("rank") % F.col("blocks")
    left = F.least(F.col("source_size") - block * block_words, F.col("words") - turn * F.col("source_size") - block * block_words)
    return own.select(F.col("k").alias("slot"), "source", turn.alias("pass"), block.alias("block"),
                      F.least(F.lit(block_words), left).cast("long").alias("words"))
