"""Name lookups: keys, recorded answers and the choice among name variants.

Per-row vendor calls become equi-joins against the response log.  Every
labelled row is expanded into the lookup keys its provider may use (full
name; first name; ``first mid``/``first-mid`` with the first name as
fallback; the same paired with the surname for first+last providers), the
keys are left-joined to one summary row per key, and one aggregation per
``(record_id, provider)`` picks the answer.  Common first names would skew
the key join, so the rows that ask for them are dealt out in shares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelbench.functions.names import clean_name_part_sql, title_case_sql
from labelbench.providers import DICTIONARY, FIRST_LAST, FULL, PROVIDERS, Provider, sql_list
from labelbench.session import materialize, spread, stored_size, tasks_for
from labelbench.sources.responses import KEY, is_success, key_summary

POS_SPACE, POS_HYPHEN, POS_FIRST, POS_FULL = 0, 1, 2, -1
# Keys with different latest answers at one time that may be broadcast.
TIED_BROADCAST_ROWS = 1_000_000
# Rows asking for one key that a task joins; more of them are shared out.
ROWS_PER_SHARE = 100_000
VARIANT_PROVIDERS = tuple(p.name for p in PROVIDERS.values()
                          if p.variant_rule == "best_evidence")


def cleaned(people: DataFrame) -> DataFrame:
    """Add ``first_clean``, ``middle_clean`` and ``last_clean``."""
    return people.select(
        "*",
        F.expr(clean_name_part_sql("`first_name`")).alias("first_clean"),
        F.expr(clean_name_part_sql("`middle_name`")).alias("middle_clean"),
        F.expr(clean_name_part_sql("`last_name`")).alias("last_clean"),
    )


def _variant_array(first: Column, middle: Column) -> Column:
    def v(pos, rnd, text):
        return F.struct(F.lit(pos).alias("pos"), F.lit(rnd).alias("round"), text.alias("variant"))
    with_mid = F.array(v(POS_SPACE, 1, F.concat(first, F.lit(" "), middle)),
                       v(POS_HYPHEN, 1, F.concat(first, F.lit("-"), middle)),
                       v(POS_FIRST, 2, first))
    return F.when(middle != F.lit(""), with_mid).otherwise(F.array(v(POS_FIRST, 1, first)))


def name_variants(people: DataFrame) -> DataFrame:
    """``record_id, pos, variant``: with a cleaned middle name pos 0 is
    ``first mid``, pos 1 ``first-mid`` and pos 2 the first name; without
    one only pos 2."""
    c = cleaned(people)
    return c.select("record_id", F.explode(_variant_array(F.col("first_clean"),
                                                          F.col("middle_clean"))).alias("v")
                    ).select("record_id", "v.pos", "v.variant")


def _provider_array(providers) -> Column:
    return F.array(*[
        F.struct(F.lit(p.name).alias("provider"), F.lit(p.lookup_mode).alias("mode"),
                 F.lit(p.title_case_query).alias("title"))
        for p in providers])


def lookup_keys(people: DataFrame, providers) -> DataFrame:
    """Every key each row may need: ``record_id, provider, pos, round,
    query_name, query_surname`` (plus the row's other columns).

    Round 1 keys are asked first; the round 2 key (the bare first name of a
    row with a middle name) matters only when both variants are answered
    and neither is gendered.  Providers are exploded from a literal list,
    so the people table is scanned once.
    """
    providers = [PROVIDERS[p] if isinstance(p, str) else p for p in providers]
    providers = [p for p in providers if p.lookup_mode != DICTIONARY]
    c = cleaned(people).select("*", F.explode(_provider_array(providers)).alias("_p"))
    full = F.array(F.struct(F.lit(POS_FULL).alias("pos"), F.lit(1).alias("round"),
                            F.col("full_name").alias("variant")))
    keys = F.when(F.col("_p.mode") == F.lit(FULL), full).otherwise(
        _variant_array(F.col("first_clean"), F.col("middle_clean")))
    k = c.select("*", F.explode(keys).alias("_k"))
    name = F.expr(f"CASE WHEN _p.title THEN {title_case_sql('_k.variant')} ELSE _k.variant END")
    surname = F.when(F.col("_p.mode") == F.lit(FIRST_LAST), F.col("last_clean")).otherwise(F.lit(""))
    return k.select(
        *[x for x in people.columns], "first_clean", "middle_clean", "last_clean",
        F.col("_p.provider").alias("provider"), F.col("_k.pos").alias("pos"),
        F.col("_k.round").alias("round"), name.alias("query_name"),
        surname.alias("query_surname"),
    )


# The response field that ranks middle-name variants, by evidence rule.
EVIDENCE_FIELDS = {"samples": "samples", "confidence": "confidence", "abs_scale": "scale",
                   "count": "count"}


def _evidence_sql(provider: str = "provider", body: str = "body") -> str:
    """Per provider, the evidence of an answer (a double, null if absent)."""
    whens = []
    for p in PROVIDERS.values():
        if p.variant_rule != "best_evidence":
            continue
        field = EVIDENCE_FIELDS[p.evidence_field]
        v = f"try_cast(get_json_object({body}, '$.{field}') AS DOUBLE)"
        if p.evidence_field == "abs_scale":
            v = f"abs({v})"
        whens.append(f"WHEN {provider} = '{p.name}' THEN {v}")
    return "CASE " + " ".join(whens) + " END"


def _gendered_sql(provider: str = "provider", gender: str = "answer_gender") -> str:
    whens = " ".join(
        f"WHEN {provider} = '{p.name}' THEN {gender} IN ({sql_list(p.female_labels + p.male_labels)})"
        for p in PROVIDERS.values())
    return f"coalesce(CASE {whens} ELSE false END, false)"


def answer_facts(responses: DataFrame) -> DataFrame:
    """A per-key summary with gender and evidence of the current answer, but no body.

    Bodies are read where they lie; the shuffle carries a few numbers for each
    key.  Only keys whose latest answers came at the same time with different
    bodies need those bodies, since the greater one counts.
    """
    read = responses.select(*KEY, "fetched_at", "body", is_success(F.col("body")).alias("ok"))
    facts = materialize(read.selectExpr(*KEY, "fetched_at", "ok", "xxhash64(body) AS mark", "get_json_object(body, '$.gender') AS _gender",
                            f"{_evidence_sql()} AS _evidence").groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("ok").alias("n_ok"),
        F.max(F.when(F.col("ok"), F.struct("fetched_at", "mark", "_gender", "_evidence"))).alias("best"),
        F.max(F.when(F.col("ok"), F.struct("fetched_at", F.bitwise_not("mark").alias("mark")))).alias("other")))
    tied = facts.filter("best.mark != ~other.mark").select(*KEY, F.col("best.fetched_at").alias("fetched_at"))
    if tied.count() <= TIED_BROADCAST_ROWS:
        tied = F.broadcast(tied)
    greater = (read.filter("ok").join(tied, [*KEY, "fetched_at"]).groupBy(*KEY).agg(F.max("body").alias("body"))
               .selectExpr(*KEY, "true AS _tied", "get_json_object(body, '$.gender') AS _g", f"{_evidence_sql()} AS _e"))
    return facts.join(greater, list(KEY), "left").selectExpr(
        *KEY, "n_rows", "n_ok", "CAST(NULL AS STRING) AS body", "CASE WHEN _tied THEN _g ELSE best._gender END AS _gender",
        "CASE WHEN _tied THEN _e ELSE best._evidence END AS _evidence")


def answers_as_of(keys: DataFrame, responses: DataFrame, cutoff: str) -> DataFrame:
    """``keys`` with the summary of the responses fetched strictly before each row's ``cutoff``.

    Questions and answers are merged in the order of key and time and sorted
    by range over all tasks; running totals then pass over them once.  A key
    that began in earlier tasks takes over their totals, one small row each,
    so neither a popular key nor a long log multiplies the work.
    """
    ok = is_success(F.col("body"))
    log = responses.select(*KEY, F.col("fetched_at").alias("_at"), F.lit(1).alias("_answer"), ok.alias("_ok"),
                           F.when(ok, F.struct("fetched_at", "body")).alias("_best"))
    asked = keys.withColumns({"_at": F.col(cutoff), "_answer": F.lit(0)})
    merged = materialize(asked.unionByName(log, allowMissingColumns=True).repartitionByRange(*KEY, "_at", "_answer")
                         .withColumn("_task", F.spark_partition_id()))
    totals = {"n_rows": F.sum("_answer"), "n_ok": F.count_if("_ok"), "_best": F.max("_best")}
    so_far = Window.partitionBy(*KEY, "_task").orderBy("_at", "_answer").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*KEY).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    # A task holds at most one key that began before it.
    earlier = (merged.groupBy(*KEY, "_task").agg(*[t.alias(c) for c, t in totals.items()])
               .select(*KEY, "_task", F.sum("n_rows").over(before).alias("_n_rows"), F.sum("n_ok").over(before).alias("_n_ok"),
                       F.max("_best").over(before).alias("_earlier")).filter("_n_rows > 0"))
    here = merged.select(*keys.columns, "_task", "_answer", *[t.over(so_far).alias("_b" if c == "_best" else c) for c, t in totals.items()])
    return (here.filter("_answer = 0").join(F.broadcast(earlier), [*KEY, "_task"], "left")
            .select(*keys.columns, (F.col("n_rows") + F.coalesce("_n_rows", F.lit(0))).alias("n_rows"),
                    (F.col("n_ok") + F.coalesce("_n_ok", F.lit(0))).alias("n_ok"), F.greatest("_b", "_earlier")["body"].alias("body")))


def with_answer_fields(summary: DataFrame) -> DataFrame:
    """Add the current answer's gender and evidence to a per-key summary.

    Parsing here, once per key, rather than after the join to the labelled
    rows keeps a common name's answer from being parsed once per row.
    """
    return summary.selectExpr("*", "get_json_object(body, '$.gender') AS _gender",
                              f"{_evidence_sql()} AS _evidence")


def _answer_facts(j: DataFrame, keep) -> DataFrame:
    """Answer facts of keys joined to a per-key summary with answer fields."""
    keep = [f"`{c}`" for c in keep]
    facts = j.selectExpr(
        *keep,
        "coalesce(query_name <> '', false) AND coalesce(n_ok > 0, false) AS answered",
        "coalesce(query_name <> '', false) AND coalesce(n_rows > 0 AND n_ok = 0, false) AS failed",
        "body AS _body", "_gender", "_evidence",
    ).selectExpr(
        *keep, "answered", "failed",
        "CASE WHEN answered THEN _body END AS body",
        "CASE WHEN answered THEN _gender END AS answer_gender",
        "CASE WHEN answered THEN _evidence END AS evidence",
    )
    return facts.selectExpr(*keep, "answered", "failed", "body", "answer_gender",
                            f"CASE WHEN answered THEN {_gendered_sql()} END AS gendered",
                            "evidence")


def join_answers(keys: DataFrame, summary: DataFrame, tasks: int) -> DataFrame:
    """``keys`` with the summary of their answers, in ``tasks`` tasks of similar size.

    A key that more than :data:`ROWS_PER_SHARE` rows ask for, such as a common
    first name, is dealt out in shares, and its summary is copied to each.  The
    summary has one row a key and is hashed, so nothing is sorted.
    """
    on = list(KEY)
    if tasks > keys.sparkSession.sparkContext.defaultParallelism:
        asked = keys.groupBy(F.xxhash64(*KEY).alias("_hash")).agg(F.count("*").alias("n")).filter(F.col("n") > ROWS_PER_SHARE)
        common = F.broadcast(materialize(asked.select("_hash", F.ceil(F.col("n") / ROWS_PER_SHARE).alias("_shares"))))
        shares = F.coalesce("_shares", F.lit(1))

        def shared(df, share):
            return df.withColumn("_hash", F.xxhash64(*KEY)).join(common, "_hash", "left").withColumn("_share", share).drop("_hash", "_shares")

        keys = shared(keys, F.pmod(F.xxhash64("record_id"), shares))
        summary = shared(summary, F.explode(F.sequence(F.lit(0).cast("long"), shares - 1)))
        on.append("_share")
    return keys.repartition(tasks, *on).join(summary.repartition(tasks, *on).hint("shuffle_hash"), on, "left")


def resolve(keyed: DataFrame, carry=()) -> DataFrame:
    """Pick one answer per ``(record_id, provider)`` from its keyed answers.

    Without a middle name (or for full-name lookups) the single key's answer
    is taken.  With one: if either two-name variant is gendered, the
    answered variant with the most evidence wins (missing evidence lowest,
    ties to the space variant; genderize_io variants without a count are
    not eligible), even if the winner itself is not gendered.  Otherwise,
    when both variants are answered, the first name's answer is taken; if
    not, the row is unresolved.

    Besides the choice, the result tells which keys are still needed and
    whether any needed key has only failed responses.
    """
    carry = list(carry)
    fields = ["answered", "failed", "body", "answer_gender", "gendered", "evidence",
              "query_name", "query_surname"]

    def at(pos, name):
        return F.max(F.when(F.col("pos") == F.lit(pos), F.struct(*fields))).alias(name)

    per = keyed.groupBy("record_id", "provider").agg(
        *[F.first(c).alias(c) for c in carry],
        at(POS_SPACE, "k0"), at(POS_HYPHEN, "k1"), at(POS_FIRST, "k2"), at(POS_FULL, "kf"))
    k0, k1, k2, kf = (F.col(c) for c in ("k0", "k1", "k2", "kf"))
    has_full = kf.isNotNull()
    has_mid = k0.isNotNull()
    a0 = F.coalesce(k0.answered, F.lit(False))
    a1 = F.coalesce(k1.answered, F.lit(False))
    g0 = F.coalesce(k0.gendered, F.lit(False))
    g1 = F.coalesce(k1.gendered, F.lit(False))
    needs_count = F.col("provider") == F.lit("genderize_io")
    el0 = a0 & (~needs_count | k0.evidence.isNotNull())
    el1 = a1 & (~needs_count | k1.evidence.isNotNull())
    neg = F.lit(float("-inf"))
    zero_wins = el0 & (~el1 | (F.coalesce(k0.evidence, neg) >= F.coalesce(k1.evidence, neg)))
    gendered_branch = has_mid & (g0 | g1)
    fallback_branch = has_mid & ~(g0 | g1) & a0 & a1
    chosen_key = (
        F.when(has_full, F.lit(POS_FULL))
        .when(~has_mid, F.lit(POS_FIRST))
        .when(gendered_branch & zero_wins, F.lit(POS_SPACE))
        .when(gendered_branch & el1, F.lit(POS_HYPHEN))
        .when(fallback_branch, F.lit(POS_FIRST))
    )
    chosen = (F.when(chosen_key == POS_FULL, kf).when(chosen_key == POS_FIRST, k2)
              .when(chosen_key == POS_SPACE, k0).when(chosen_key == POS_HYPHEN, k1))
    answered = F.coalesce(chosen.answered, F.lit(False))
    # Keys a row needs: its round 1 keys, and the first name in round 2.
    needed_failed = (
        F.coalesce(kf.failed, F.lit(False))
        | (~has_mid & ~has_full & F.coalesce(k2.failed, F.lit(False)))
        | (has_mid & (F.coalesce(k0.failed, F.lit(False)) | F.coalesce(k1.failed, F.lit(False))))
        | (fallback_branch & F.coalesce(k2.failed, F.lit(False)))
    )
    return per.select(
        "record_id", "provider", *carry,
        F.when(answered & (chosen_key >= 0), chosen_key).cast("int").alias("chosen_pos"),
        F.when(answered, chosen.body).alias("api_body"),
        F.when(answered, chosen.answer_gender).alias("api_gender"),
        answered.alias("answered"),
        (~answered & needed_failed).alias("failed"),
        fallback_branch.alias("needs_round2"),
        "k0", "k1", "k2", "kf",
    ).withColumn("open_keys", open_keys()).drop("k0", "k1", "k2", "kf")


def open_keys() -> Column:
    """The keys a resolved row still needs, each with the round it belongs to."""
    def key(k, rnd, cond=F.lit(True)):
        return F.when(cond & k.isNotNull() & ~F.coalesce(k.answered, F.lit(False)),
                      F.struct(k.query_name.alias("query_name"),
                               k.query_surname.alias("query_surname"),
                               F.lit(rnd).alias("round")))
    k0, k1, k2, kf = (F.col(c) for c in ("k0", "k1", "k2", "kf"))
    has_mid = k0.isNotNull()
    return F.array_compact(F.array(key(kf, 1), key(k0, 1), key(k1, 1), key(k2, 1, ~has_mid),
                                   key(k2, 2, has_mid & F.col("needs_round2"))))


def pending_keys(rows: DataFrame) -> DataFrame:
    """Distinct keys of the ``open_keys`` of rows, with the round they belong to."""
    named = rows.select("provider", F.explode("open_keys").alias("k")).select("provider", "k.*").filter("query_name <> ''")
    return named.groupBy(*KEY).agg(F.min("round").cast("int").alias("round"))


def normalized_dictionary(dictionary: DataFrame) -> DataFrame:
    """One entry per lower-cased name; among several, the name first in
    binary order wins."""
    return dictionary.groupBy(F.lower(F.col("name")).alias("_key")).agg(
        F.min_by(F.col("label"), F.col("name")).alias("_label"))


def lookup_dictionary(people: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Offline dictionary answer per row: the hyphenated first and middle
    name if listed (final even when ``andy``), else the first name, else
    ``unknown``.  Adds ``api_gender`` and ``via``.

    The dictionary is a reference table; callers pass it broadcast when its
    size is known to be small.
    """
    c = cleaned(people)
    d = normalized_dictionary(dictionary)
    hy = d.select(F.col("_key").alias("_hk"), F.col("_label").alias("_hl"))
    fi = d.select(F.col("_key").alias("_fk"), F.col("_label").alias("_fl"))
    hyphen_key = F.when(F.col("middle_clean") != F.lit(""),
                        F.lower(F.concat(F.col("first_clean"), F.lit("-"), F.col("middle_clean"))))
    j = (c.withColumn("_hyphen", hyphen_key)
         .withColumn("_first", F.lower(F.col("first_clean")))
         .join(hy, F.col("_hyphen") == F.col("_hk"), "left")
         .join(fi, F.col("_first") == F.col("_fk"), "left"))
    api = F.coalesce(F.col("_hl"), F.col("_fl"), F.lit("unknown"))
    via = F.when(F.col("_hl").isNotNull(), F.lit("hyphen")).when(F.col("_fl").isNotNull(),
                                                                  F.lit("first"))
    return j.select(*c.columns, api.alias("api_gender"), via.alias("via"))


def lookup_tasks(people: DataFrame, responses: DataFrame, providers) -> int:
    """Tasks for a lookup, in which every row of ``people`` is repeated for each provider."""
    return tasks_for(people.sparkSession, stored_size(people) * len(providers) + stored_size(responses),
                     people.count() * len(providers) + responses.count())


def keyed_answers(people: DataFrame, responses: DataFrame, providers,
                  cutoff: str | None = None, bodies: bool = True, tasks: int | None = None) -> DataFrame:
    """Keys of ``people`` for ``providers`` with their answers.

    ``answered``: the key has a successful row (an empty query name never
    has an answer); ``failed``: it has rows but none successful.

    With ``cutoff`` naming a timestamp column of ``people``, each row only
    sees responses fetched strictly before its own cutoff (an as-of lookup).
    Without ``bodies`` the answers' texts stay out of all shuffles and are
    null.  ``tasks`` is what :func:`lookup_tasks` gives, if known already.
    """
    tasks = tasks or lookup_tasks(people, responses, providers)
    keys = lookup_keys(people.repartition(tasks, "record_id"), providers)
    names = [p if isinstance(p, str) else p.name for p in providers]
    responses = spread(responses.filter(F.col("provider").isin(names)), *KEY)
    if cutoff is not None:
        return _answer_facts(with_answer_fields(answers_as_of(keys, responses, cutoff)), keys.columns)
    summary = with_answer_fields(key_summary(responses)) if bodies else answer_facts(responses)
    return _answer_facts(join_answers(keys, summary, tasks), keys.columns)


def chosen_answers(people: DataFrame, responses: DataFrame, providers, carry=(),
                   cutoff: str | None = None, bodies: bool = True) -> DataFrame:
    """The answer chosen for each row of ``people`` and provider, see :func:`keyed_answers` and :func:`resolve`."""
    tasks = lookup_tasks(people, responses, providers)
    keyed = keyed_answers(people, responses, providers, cutoff, bodies, tasks)
    return resolve(keyed.repartition(tasks, "record_id", "provider"), carry)


def provider_of(name: str) -> Provider:
    if name not in PROVIDERS:
        raise ValueError(f"unknown provider {name!r}; expected one of {', '.join(PROVIDERS)}")
    return PROVIDERS[name]
