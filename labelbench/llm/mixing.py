"""Mixing sources to target weights by pivotal dependent rounding."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from labelbench.llm.staging import if_small, stage

#: Documents, and later leftovers, that one rounding step takes together.
FAN_IN = 256
WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORDS)), F.lit(0)).cast("long")


def repeating_weights(weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> Callable[[DataFrame], DataFrame]:
    """Weigh sources in code point order, null last, by ``weights`` over and over."""
    def weigh(sources: DataFrame) -> DataFrame:
        place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
        given = F.array(*[F.lit(float(w)) for w in weights])
        return sources.withColumn("weight", F.get(given, place % len(weights)))
    return weigh


def source_targets(sources: DataFrame, budget: float, most: float) -> DataFrame:
    """Add each source's ``target`` words: a share by ``weight`` of ``budget``
    times all words, at most ``most`` times its own words, any excess reshared
    by weight among the others.

    Sources are ordered by the level at which they reach their limit.  With
    the first k of them at their limits the rest share at level
    (total - limits) / (weights left); the right level is the largest of these.
    ``sources`` has one row per source, so one task orders them.
    """
    limit = F.lit(float(most)) * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.lit(float(budget)) * F.sum("source_size").over(everything)
             - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (sources.withColumn("level", level)
            .withColumn("target", F.least(limit, F.max("level").over(everything) * F.col("weight"))).drop("level"))


DOC = "struct<size:bigint,doc_id:bigint,key:bigint,share:double>"
DECIDED = "array<struct<size:bigint,doc_id:bigint,key:bigint,extra:int>>"


def _let(value: str, name: str, body: str) -> str:
    """``body`` with ``name`` bound to ``value``, which is computed once."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _duel() -> str:
    """One pivotal step between the open document ``s.open`` and the next, ``e``.

    Words move from one to the other until one is taken or left for certain:
    ``give`` words can go to the open one, ``lose`` words from it.  Choosing
    the direction with probability proportional to the other amount keeps
    every document's expected share, and the sum of expected words is exact.
    """
    done = "named_struct('size', {0}.size, 'doc_id', {0}.doc_id, 'key', {0}.key, 'extra', {1})"
    left = "named_struct('size', {0}.size, 'doc_id', {0}.doc_id, 'key', {0}.key, 'share', {1})"

    def ends(to: str, frm: str, moved: str, full: str) -> str:
        filled = (f"named_struct('open', {left.format(frm, f'greatest(0D, {frm}.share - {moved} / {frm}.size)')}, "
                  f"'done', array_append(s.done, {done.format(to, 1)}))")
        emptied = (f"named_struct('open', {left.format(to, f'least(1D, {to}.share + {moved} / {to}.size)')}, "
                   f"'done', array_append(s.done, {done.format(frm, 0)}))")
        return f"if({full}, {filled}, {emptied})"

    amounts = ("named_struct('give', least(o.size * (1 - o.share), e.size * e.share), "
               "'lose', least(o.size * o.share, e.size * (1 - e.share)), "
               "'u', (xxhash64(o.key, e.key, 17) & 1048575) / 1048576D)")
    step = (f"if(m.u * (m.give + m.lose) < m.lose, "
            f"{ends('o', 'e', 'm.give', 'o.size * (1 - o.share) <= e.size * e.share')}, "
            f"{ends('e', 'o', 'm.lose', 'e.size * (1 - e.share) <= o.size * o.share')})")
    return ("if(s.open is null, named_struct('open', e, 'done', s.done), "
            + _let("s.open", "o", _let(amounts, "m", step)) + ")")


def _round_groups(shares: DataFrame) -> DataFrame:
    """Settle all but one document of every (source, part)."""
    start = f"named_struct('open', cast(null as {DOC}), 'done', cast(array() as {DECIDED}))"
    return (shares.groupBy("source", "part")
            .agg(F.sort_array(F.collect_list(F.struct("size", "doc_id", "key", "share")), asc=False).alias("docs"))
            .selectExpr("source", "part", f"aggregate(docs, {start}, (s, e) -> {_duel()}) as settled")
            .selectExpr("source", "part", "settled.open as open", "settled.done as done"))


def mix_sources(docs: DataFrame, weigh: Callable[[DataFrame], DataFrame] | None = None, budget: float = 1.5,
                most: float = 2.0, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How often each document is taken so that sources meet their target words.

    A source with target t and s words takes each document t/s times: the
    whole part for certain, the fraction by dependent rounding.  Small parts
    of a source are rounded side by side, each leaving one document open;
    the open ones are rounded again, part by part, until one is left, which
    goes to the nearer side.  A source thus misses its target by at most half
    a document.  Larger documents are settled first.

    Returns a row per input row: ``doc_id, source, size, source_size, target,
    copies, taken`` (``taken = copies * size``, in words).  Null text has no
    words; documents without words are taken once.  Choices depend on ids and
    texts only, so reruns agree.
    """
    sizes = stage(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(source).alias("source"),
                              word_count(text).alias("size"), F.xxhash64(doc_id, text).alias("key")), "sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = stage(source_targets((weigh or repeating_weights())(sources), budget, most)
                    .withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))), "targets")
    rated = sizes.join(if_small(targets.select(F.col("source").alias("s"), "rate", "n")),
                       F.col("source").eqNullSafe(F.col("s"))).drop("s")
    share = F.col("rate") - F.floor("rate")
    open_ = (F.col("size") > 0) & (share > 0)
    parts = F.ceil(F.col("n") / FAN_IN)
    shares = rated.where(open_).select("source", "size", "doc_id", "key", share.alias("share"),
                                       F.pmod(F.xxhash64("key"), parts).alias("part"))
    settled = [rated.where(~open_).select("source", "doc_id", "size", F.lit(0).alias("extra"))]
    left = -(-(targets.agg(F.max("n")).first()[0] or 0) // FAN_IN)
    while True:
        rounded = stage(_round_groups(shares), "rounded")
        settled.append(rounded.selectExpr("source", "inline(done)").select("source", "doc_id", "size", "extra"))
        if left <= 1:
            break
        left = -(-left // FAN_IN)
        shares = rounded.selectExpr("source", "open.*", f"part div {FAN_IN} as part")
    settled.append(rounded.selectExpr("source", "open.doc_id", "open.size", "int(open.share >= 0.5) as extra"))
    every = settled[0]
    for more in settled[1:]:
        every = every.unionByName(more)
    copies = F.when(F.col("size") == 0, 1).otherwise(F.floor("rate") + F.col("extra")).cast("long")
    return (every.join(if_small(targets.withColumnRenamed("source", "s")), F.col("source").eqNullSafe(F.col("s")))
            .withColumn("copies", copies)
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def take_mix(docs: DataFrame, mix: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as ``mix`` takes its id.

    Rows that share an id are taken as often as the most taken of them.
    """
    copies = stage(mix.groupBy(F.col("doc_id").alias("__id")).agg(F.max("copies").alias("__n")).where("__n > 0"), "mix")
    return (docs.join(if_small(copies), F.col(f"`{doc_id}`").eqNullSafe(F.col("__id")))
            .withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__n"))))
            .select(*[docs[f"`{c}`"] for c in docs.columns]))
