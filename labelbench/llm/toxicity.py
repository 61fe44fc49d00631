"""Toxicity of texts by a weighted finite-state grammar over their clauses.

A lexicon turns words into symbols; small transducers then read the symbols
of a clause one after the other: one weakens insults after a negation, one
weakens what is reported speech, one finds the targets of threats that come
before the verb, one strengthens insults aimed at someone, one turns a threat
with a target into a hit as weak as the threat.  Composed, they are a single
table that is followed word by word.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from labelbench.llm.staging import if_small, stage
from labelbench.llm.text_arrays import mix, shingles, text_chunks, utf8, words

#: Most labelled texts that the insult lexicon is learned from; those with the smallest hash of their id are taken.
LEARNED_FROM = 20_000
#: Longest word beginning that can stand for a family of inflected insults.
LONGEST_STEM = 8
MOST_STEMS = 5_000

SYMBOLS = OTHER, INSULT, THREAT, DENIED, TOLD, TOLD_DENIED, TARGET, OBJECT, SUBJECT, TURN, NEGATION, REPORT, HIT = (
    "other insult threat denied told told_denied target object subject turn negation report hit".split())
#: Everyday words of the grammar; insults are learned from labels.
WORD_LISTS = {
    # What was done already is no threat, so past forms are left out.
    THREAT: "kill killing murder murdering hurt hurting destroy destroying burn burning stab stabbing shoot shooting beat beating "
            "strangle strangling choke choking slaughter slaughtering "
            "töten töte umbringen erschießen erstechen erwürgen verprügeln tuer tuerai frapper étrangler égorger poignarder "
            "matar mataré golpear estrangular apuñalar",
    TARGET: "you your yourself him her them dir toi vous ti usted ustedes",
    # Targets that also stand before the verb.
    OBJECT: "te dich euch",
    # Someone who acts, and so is not whom a threat before them is aimed at.
    SUBJECT: "he she they du tu",
    # After these words comes another object, place or clause.
    TURN: "a an the and or but if when while until till before after because so that which who in on at with for by "
          "der die das den ein eine einen und oder aber wenn bis weil dass im mit für "
          "le la les un une et ou mais si quand dans avec pour que el los las una y o pero cuando en con para",
    NEGATION: "not no never isn't aren't wasn't weren't don't doesn't didn't won't wouldn't can't cannot couldn't shouldn't "
              "mustn't nicht kein keine nie ne pas jamais nunca jamás",
    REPORT: "said says wrote writes called quoted reported sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
#: Wishes of death, which count as threats with their target.
WISH = re.compile(r"\b(?:(?:you|he|she|they)(?: all)? (?:should|deserve to|deserves to|ought to)(?: all)?|(?:hope|want) (?:you|he|she|they|him|her|them)(?: all)?(?: to)?)"
                  r" (?:die|dies)\b")
#: Contests and chores that sound like threats: beat them at chess, burn them off.
HARMLESS = re.compile(r"\b(?:beat|burn|destroy|shoot|kill)(?:ing)? (?:you|him|her|them) (?:at|off|down|to it)\b(?! (?:home|school|work|night))")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE = re.compile(r"[^.!?;:\n]+")

#: state, symbol -> next state, symbol, factor; a missing arc keeps state and symbol at factor 1.
Arcs = dict[tuple[int, str], tuple[int, str, float]]
NEGATED: Arcs = {**{(s, NEGATION): (3, OTHER, 1.0) for s in range(4)},
                 **{(s, x): (s - 1, x, 1.0) for s in (1, 2, 3) for x in (OTHER, TARGET, OBJECT, SUBJECT, TURN, REPORT)},
                 **{(s, x): (s - 1, x, 0.2) for s in (1, 2, 3) for x in (INSULT, HIT)},
                 **{(s, THREAT): (s - 1, DENIED, 1.0) for s in (1, 2, 3)}}
REPORTED: Arcs = {**{(s, REPORT): (1, OTHER, 1.0) for s in (0, 1)},
                  (1, INSULT): (1, INSULT, 0.3), (1, HIT): (1, HIT, 0.3), (1, THREAT): (1, TOLD, 1.0), (1, DENIED): (1, TOLD_DENIED, 1.0)}
AIMED: Arcs = {(0, TARGET): (1, TARGET, 1.0), (0, SUBJECT): (1, SUBJECT, 1.0), (1, INSULT): (1, INSULT, 1.5)}
#: What a hit weighs after each kind of threat.
STRENGTHS = {THREAT: 1.0, DENIED: 0.2, TOLD: 0.3, TOLD_DENIED: 0.06}
#: Words after a threat among which its target must be, and words before it.
REACH = 5
REACH_BACK = 3
#: States count the words left in which a threat can follow its target.
AHEAD: Arcs = {**{(s, OBJECT): (REACH_BACK, TARGET, 1.0) for s in range(REACH_BACK + 1)},
               **{(s, x): (s - 1, x, 1.0) for s in range(1, REACH_BACK + 1) for x in (OTHER, TARGET, TURN, NEGATION)},
               **{(s, SUBJECT): (0, SUBJECT, 1.0) for s in range(1, REACH_BACK + 1)},
               **{(s, kind): (0, HIT, weight) for s in range(1, REACH_BACK + 1) for kind, weight in STRENGTHS.items()}}


def _threatened() -> Arcs:
    """State 0 has no threat; the others stand for a kind of threat and the words left to find its target."""
    arcs: Arcs = {}
    begin = {kind: (k + 1) * REACH for k, kind in enumerate(STRENGTHS)}
    for kind, strength in STRENGTHS.items():
        for state in range(begin[kind] - REACH + 1, begin[kind] + 1):
            after = 0 if state == begin[kind] - REACH + 1 else state - 1
            arcs |= {(state, x): (after, x, 1.0) for x in (OTHER, INSULT)}
            arcs |= {(state, x): (0, x, 1.0) for x in (SUBJECT, TURN)}
            arcs[state, TARGET] = (0, HIT, strength)
    return arcs | {(s, kind): (begin[kind], OTHER, 1.0) for s in range(len(STRENGTHS) * REACH + 1) for kind in STRENGTHS}


THREATENED = _threatened()


def compose(*transducers: Arcs) -> dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], str, float]]:
    """One table for transducers that each read what the one before writes."""
    start = (0,) * len(transducers)
    table, todo = {}, [start]
    while todo:
        states = todo.pop()
        for first in SYMBOLS:
            symbol, factor, after = first, 1.0, []
            for arcs, state in zip(transducers, states, strict=True):
                state, symbol, weight = arcs.get((state, symbol), (state, symbol, 1.0))
                after.append(state)
                factor *= weight
            table[states, first] = (tuple(after), symbol, factor)
            if (tuple(after), OTHER) not in table and tuple(after) not in todo and tuple(after) != states:
                todo.append(tuple(after))
    return table


GRAMMAR = compose(NEGATED, REPORTED, AHEAD, AIMED, THREATENED)
START = (0, 0, 0, 0, 0)
THREAT_WEIGHT = 4.0
#: Stands for a wish of death among the words of a clause.
WISHED = "deathwish"


class Lexicon:
    """Symbols and weights of words: given words, and insults as whole words (``word$``) or beginnings."""

    def __init__(self, insults: dict[str, float]):
        self.insults = insults
        self.symbols = {w: s for s, text in WORD_LISTS.items() for w in text.split()} | {WISHED: HIT}
        whole = sorted(re.escape(s[:-1]) for s in insults if s[-1] == "$")
        stems = sorted(re.escape(s) for s in insults if s[-1] != "$")
        threats = sorted(re.escape(w) for w, s in self.symbols.items() if s == THREAT)
        parts = [f"(?:{'|'.join([*whole, *threats, WISHED])})(?![^\\W\\d_])", *([f"(?:{'|'.join(stems)})"] if stems else [])]
        self.telling = re.compile(rf"(?<![^\W\d_])(?:{'|'.join(parts)})")

    def read(self, word: str) -> tuple[str, float]:
        weight = self.insults.get(word + "$", 0.0)
        for n in range(3, min(len(word), LONGEST_STEM) + 1):
            weight = max(weight, self.insults.get(word[:n], 0.0))
        return (INSULT, weight) if weight else (self.symbols.get(word, OTHER), THREAT_WEIGHT)

    def score(self, text: str) -> float:
        """Sum over the clauses of ``text`` of what the grammar makes of their words."""
        text = WISH.sub(WISHED, text.lower().replace("\u2019", "'"))
        total = 0.0
        if not self.telling.search(text):
            return total
        for clause in CLAUSE.finditer(text):
            if self.telling.search(text, *clause.span()):
                state = START
                for word in WORD.findall(HARMLESS.sub(" ", clause[0])):
                    symbol, weight = self.read(word)
                    state, symbol, factor = GRAMMAR[state, symbol]
                    if symbol in (INSULT, HIT):
                        total += factor * weight
        return total


def _minima(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Eight smallest shingle hashes of each text, each under another order."""
    for batch in text_chunks(batches, "text"):
        values, rows = shingles(*words(*utf8(batch.column("text"))), 3)
        first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]]) if len(rows) else np.zeros(0, np.int64)
        found = [np.minimum.reduceat(mix(values + np.uint64(k)), first).view(np.int64) if len(first) else np.zeros(0, np.int64)
                 for k in range(8)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(rows[first])),
             pa.array(np.array(found).T.tolist(), pa.list_(pa.int64()))], ["doc_id", "minima"])


def _stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and how many other texts each word and each word beginning occurs."""
    counts = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
            different = set(WORD.findall((text or "").lower()))
            stems = {w[:n] for w in different for n in range(3, min(len(w), LONGEST_STEM) + 1)}
            counts[toxic].update(stems)
            counts[toxic].update(w + "$" for w in different if len(w) <= 40)
    keys = list(counts[0].keys() | counts[1].keys())
    for at in range(0, len(keys), 100_000):
        part = keys[at:at + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.string()), *(pa.array([c[k] for k in part], pa.int64()) for c in counts)],
                                         ["stem", "clean", "toxic"])


def learn_insults(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, float], float]:
    """Words and word beginnings that mark toxic texts, with their weights, and the log odds of toxicity.

    A weight is the log of how much more often a toxic text has the word.  A
    stem must occur in more toxic texts than chance gives any of so many
    stems, and hardly in others.  Of near copies in the sample only one is
    used, since the words they share would all seem telling.
    """
    known = (labels.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LEARNED_FROM))
    known = stage(known, "labels")
    sample = docs.join(if_small(known), "doc_id")
    seen, alone = set(), []
    for row in sorted(sample.select("doc_id", "text").mapInArrow(_minima, "doc_id long, minima array<long>").collect()):
        if seen.isdisjoint(row.minima):
            alone.append((row.doc_id,))
        seen.update(row.minima)
    if not alone:
        return {}, 0.0
    alone = docs.sparkSession.createDataFrame(alone, "doc_id long")
    used = stage(known.join(alone, "doc_id", "left_semi"), "labels")
    n = {r.label: r["count"] for r in used.groupBy("label").count().collect()}
    toxic, clean = n.get(1, 0), n.get(0, 0)
    odds = math.log((toxic + 0.5) / (clean + 0.5))
    if not toxic or not clean:
        return {}, odds
    share = toxic / (toxic + clean)
    stems = stage(docs.join(if_small(used), "doc_id").select("text", "label")
                  .mapInArrow(_stems, "stem string, clean long, toxic long")
                  .groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
                  .where("toxic >= 3"), "stems")
    least = 1 + math.log(max(stems.count(), 2)) / -math.log(share)
    telling = (stems.where((F.col("toxic") >= least) & (F.col("clean") / clean <= 0.02 * F.col("toxic") / toxic))
               .orderBy(F.desc("toxic"), F.desc(F.length("stem")), "stem").limit(MOST_STEMS).collect())
    insults: dict[str, float] = {}
    begun = set()
    for stem, c, t in telling:
        plain = stem.rstrip("$")
        if plain not in begun and not any(plain[:k] in insults for k in range(3, len(plain) + 1)):
            insults[stem] = math.log((t + 0.5) / (toxic + 1)) - math.log((c + 0.5) / (clean + 1))
            begun.update(plain[:k] for k in range(3, len(plain) + 1))
    return insults, odds


def score_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   label: str = "toxic") -> DataFrame:
    """``doc_id, score`` for every document: how likely it is toxic.

    ``labels`` holds ``doc_id`` and a 0/1 label of the documents to learn
    insults from; null labels are ignored.  The score is the probability
    whose log odds are those of any text being toxic plus the text's clause
    scores.  Null and empty texts get the former alone.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    insults, odds = learn_insults(docs, known.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).alias("label")))
    lexicon = Lexicon(insults)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = [lexicon.score(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(total, pa.float64())], ["doc_id", "total"])

    return (docs.mapInArrow(run, "doc_id long, total double")
            .select("doc_id", (1 / (1 + F.exp(-(F.col("total") + F.lit(min(odds, -0.5)))))).alias("score")))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, doc_id: str = "doc_id",
               text: str = "text") -> DataFrame:
    """``docs`` without the documents scored ``threshold`` or more."""
    gone = stage(score_toxicity(docs, labels, doc_id, text).where(F.col("score") >= threshold)
                 .select(F.col("doc_id").alias("__id")).distinct(), "toxic")
    return docs.join(if_small(gone), F.col(f"`{doc_id}`").eqNullSafe(F.col("__id")), "left_anti")
