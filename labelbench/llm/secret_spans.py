"""Where texts hold passwords, keys and tokens, as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
              r"([A-Za-z0-9+/_.=-]+)")
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_RUN = r"[0-9a-f]{24,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")

#: Characters of a window over a candidate string.
WINDOW = 20
#: Least bits a character in some window, by the characters the string is made of; 999 of 1000 random keys of 20 characters have them.
LEAST_BITS = {r"^[0-9a-f]+$|^[0-9A-F]+$": 2.7, r"^[a-z]+$|^[A-Z]+$": 3.0, r"^[a-z0-9]+$|^[A-Z0-9]+$": 3.1, r"^.*$": 3.4}
#: With a digit and so many bits a string is random even if it holds words.
SURE_BITS = {r"^[0-9a-fA-F]+$": 3.0, r"^[A-Za-z0-9]+$": 3.8, r"^.*$": 3.9}

#: Harmless strings: plain numbers and dates, ruled lines, UUIDs.
ALLOWED = (r"^[0-9+/_=-]+$",
           r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$")
#: Letter pairs that are common in English, German, French and Spanish words.
PAIRS = (
    " ab ac ad ae ai al am an ao ap ar as at au be bl bo ca ce ch ci ck cl co ct cu da de di do ds dt ea "
    "eb ec ed ee ef eh ei el em en eo ep er es et eu ev ex fa fe fi fo fr ft ga ge gi ha hb he hh hi hl "
    "hn ho hr hs ht ia ib ic id ie if ig il im in io ir is it iv ke kt la le li ll lo lt ly ma me mi mo "
    "mp na nb nc nd ne ng nh ni nl nn no nr ns nt nv nw oc od of oi ol om on op or os ot ou ow pa pe pf "
    "pi pl po pp pr pt qu ra rb rd re rh ri rl rm rn ro rr rs rt sa sc se sh si so sp ss st su ta te th "
    "ti tl to tr ts tt tu tz ua ub uc ue ui ul um un up ur us ut ux va ve vi wh wi ze zu ")
#: Pairs of a window that are common, or join words, wherever a string consists of words.
LEAST_PAIRS = 12

_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Slices of a long string that overlap, so that every window lies in one of them.
SLICES = f"regexp_extract_all({{}}, '(?=(.{{{{{WINDOW},{255 + WINDOW}}}}})).{{{{1,256}}}}', 1)"
_SPANS = "array<struct<start:int,kind:int,end:int,match:string>>"


def _find(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost matches that do not overlap, with code point positions.

    Splitting at the same pattern gives the text between matches, so running
    lengths of pieces and matches are the positions.
    """
    matches, pieces = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern)

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(F.get(state["pieces"], F.size(state["found"])))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                        (start + F.length(match)).alias("end"), match.alias("match"))
        return F.struct((start + F.length(match)).alias("at"), state["pieces"].alias("pieces"),
                        F.array_append(state["found"], span).alias("found"))

    none = F.expr(f"cast(array() as {_SPANS})")
    start = F.struct(F.lit(0).alias("at"), pieces.alias("pieces"), none.alias("found"))
    return F.when(text.rlike(pattern), F.aggregate(matches, start, add, lambda s: s["found"])).otherwise(none)


def _highest_entropy(value: str) -> str:
    """SQL for the most bits a character that any window of ``value`` holds.

    With counts c in a window of n characters this is log2(n) - sum(c log2 c) / n.
    The counts and the sum are carried along the string: each step adds one
    character and drops one.  A string shorter than the window gives 0.
    """
    term = "if({0} < 2, 0D, ({0}) * log2({0}))".format
    new, old = "s.counts[c.new]", "s.counts[c.old]"
    total = (f"if(c.new = c.old, s.total, s.total + {term(f'{new} + 1')} - {term(new)}"
             f" + if(c.old < 0, 0D, {term(f'{old} - 1')} - {term(old)}))")
    place = f"locate(substr({value}, {{}}, 1), '{_ALPHABET}')".format
    return f"""
        aggregate(sequence(1, length({value})),
          named_struct('counts', array_repeat(0, {len(_ALPHABET) + 1}), 'total', 0D, 'best', 0D),
          (s, i) -> element_at(transform(
            array(named_struct('new', {place('i')}, 'old', if(i > {WINDOW}, {place(f'i - {WINDOW}')}, -1))),
            c -> element_at(transform(array({total}), t -> named_struct(
              'counts', transform(s.counts, (n, k) -> n + int(k = c.new) - int(k = c.old)),
              'total', t,
              'best', if(i < {WINDOW}, 0D, greatest(s.best, log2({WINDOW}) - t / {WINDOW})))), 1)), 1),
          s -> s.best)"""


def _like_words(value: str) -> str:
    """SQL for whether every window of ``value`` has the letter pairs of words."""
    pair = f"lower(substr({value}, i, 2))"
    marks = f"array_join(transform(sequence(1, length({value}) - 1), i -> if({pair} rlike '[+/_=-]' or instr('{PAIRS}', {pair}) > 0, 'x', '')), ',')"
    # Each mark is looked at with those that follow it in its window.
    return f"""
        element_at(transform(array(split({marks}, ',')), m -> forall(sequence(1, size(m) - {WINDOW - 2}),
          i -> length(array_join(slice(m, i, {WINDOW - 1}), '')) >= {LEAST_PAIRS})), 1)"""


def _random_looking(spans: str) -> Column:
    """Candidates with enough entropy for their characters that are neither allowed nor made of words.

    Reaching a character takes as long as the string before it, so strings are
    looked at in slices and time grows with their length only.
    """
    slices = SLICES.format("x.match")
    highest = f"array_max(transform({slices}, v -> {_highest_entropy('v')}))"
    like_words = f"forall({slices}, v -> {_like_words('v')})"
    allowed = " or ".join(f"x.match rlike '{p}'" for p in ALLOWED)
    least, sure = (" ".join(f"when x.match rlike '{p}' then {bits}D" for p, bits in limits.items()) for limits in (LEAST_BITS, SURE_BITS))
    return F.expr(f"""filter({spans}, x -> if({allowed}, false, element_at(transform(array({highest}),
        bits -> (x.match rlike '[0-9]' and bits >= case {sure} end) or (bits >= case {least} end and not {like_words})), 1)))""")


def _listed(spans: Column) -> Column:
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of likely secrets in every text.

    Three patterns give the base spans: a value of six or more characters
    assigned to a password, secret, token or API key; access key ids; long
    hexadecimal runs.  Further spans, of kind ``entropy``, are strings of key
    characters that look random: within a sliding window their characters
    are spread as evenly as in generated keys, and their letters do not follow
    each other as in words.  Numbers and UUIDs are never reported this way.

    Returns a row per input row: ``doc_id, n_assign, n_access, n_hex,
    base_sha256, spans``; a span is ``kind:start:end`` in code points, end
    exclusive, ordered by start, and ``base_sha256`` hashes the base spans so
    listed.  Null and empty texts have no spans.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.filter(_find(content, ASSIGNMENT, "assign"),
                 lambda s: F.length(F.regexp_extract(s["match"], ASSIGNMENT, 2)) >= 6).alias("assign"),
        _find(content, ACCESS_KEY, "access").alias("access"),
        _find(content, HEX_RUN, "hex").alias("hex"),
        _find(content, CANDIDATE, "entropy").alias("candidates"))
    base = F.concat("assign", "access", "hex")
    return found.select(
        "doc_id", F.size("assign").cast("long").alias("n_assign"), F.size("access").cast("long").alias("n_access"),
        F.size("hex").cast("long").alias("n_hex"), F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.concat(base, _random_looking("candidates"))).alias("spans"))
