"""Personal data and secrets in texts, found with Spark's own functions.

Four kinds have rules that settle a match: e-mail addresses, IP addresses, card
numbers (Luhn) and international phone numbers.  For everything else,
generators with high recall propose spans that may overlap, and boosted trees
decide.  The trees use the format of a span and the words before it.  They learn
from the spans of the corpus whose nature is plain from their surroundings or
from a checksum, and their threshold is set by cross-validation.  Spans that are
plainly secrets are accepted whatever the trees say.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timelake.workspace import scratch

#: Java patterns that find what ``[A-Za-z0-9._%+-]+@...`` and the like find, but never start within a run they
#: have tried (``\G`` is the end of the last match) and never give characters back, so long runs cost one pass.
BASE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.|$)){4}$"

SECRET_NAMES = r"(?:password|passwd|pwd|secret|token|api.?key|access.?key)"
NUMBER_NAMES = r"(?:iban|account|ssn|phone|mobile|\b(?:tel|call|cell|fax))"
#: What may stand between such a name and its value: ``password: x``, ``"token" = "x"``, ``account no. x``.
JOINED = (r"(?=[ \t\"':=.#])(?:[ \t](?:number|no|nr)\b)?+\.?+[\"']?+[ \t]*+(?:(?:is|was)\b[ \t]*+)?+"
          r"(?:[:=#]{1,2}+>?+[ \t]*+)?+[\"']?+")
NAMING = rf"(?i:{SECRET_NAMES}(?!\.){JOINED}|{NUMBER_NAMES}{JOINED})"

#: Generators: what could be a secret, a bank account, a national number or a phone number without country code.
#: Whatever follows a name counts, with the name as part of the match; the rest must have the form.
PROPOSED = {
    "secret": rf"(?i:{SECRET_NAMES}(?!\.){JOINED})"
              r"(?:(?<=\")[^\"\n]++(?=\")|(?<=')[^'\n]++(?=')|[^\s\"'<>,;]*[^\s\"'<>,;.:?)\]}])"
              r"|(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{12,}+",
    "account": r"\b[A-Z]{2}[0-9]{2}(?:(?: ?[A-Z0-9]{4}){3,7}+(?: ?[A-Z0-9]{1,3}\b)?+|(?: ?[A-Z0-9]{4}){2} ?[A-Z0-9]{3}\b)",
    "number": rf"(?i:{NUMBER_NAMES}{JOINED})"
              r"(?:\([0-9]++\)|[0-9]++)(?:[ .-]?+(?:\([0-9]++\)|[0-9]{2,}+))*+"
              r"|\b[0-9]{2,4}(?:[ .-][0-9]{2,4}){2,3}+\b",
}
#: Characters before a span that count as its context.
CONTEXT = 24


def named(before: Column, names: str) -> Column:
    """Whether the text before a span ends in one of ``names``."""
    return before.rlike(rf"(?i){names}(?:\W{{0,4}}|{JOINED})$")


#: Features of a span: its generator, and conditions on its text and on the text before it.
FEATURES = {
    "has_lower": lambda kind, value, before: value.rlike("[a-z]"),
    "has_upper": lambda kind, value, before: value.rlike("[A-Z]"),
    "has_sign": lambda kind, value, before: value.rlike("[^A-Za-z0-9]"),
    "hex_only": lambda kind, value, before: value.rlike("^[0-9a-f]+$"),
    "long": lambda kind, value, before: F.length(value) >= 16,
    "very_long": lambda kind, value, before: F.length(value) >= 32,
    "many_digits": lambda kind, value, before: 4 * F.length(digits(value)) >= F.length(value),
    "mixed": lambda kind, value, before: value.rlike("([0-9][A-Za-z]+){3}"),
    "assigned": lambda kind, value, before: before.rlike("[=:][\\s\"']*$"),
    "quoted": lambda kind, value, before: before.rlike("[\"']$"),
    "account": lambda kind, value, before: F.lit(kind == "account"),
    "number": lambda kind, value, before: F.lit(kind == "number"),
    "named_secret": lambda kind, value, before: named(before, SECRET_NAMES),
    "named_number": lambda kind, value, before: named(before, NUMBER_NAMES),
}


MATCHES = "array<struct<start:bigint,end:bigint,value:string,before:string>>"


#: Matches whose places are worked out together (see ``matches``).
SPANS_IN_BLOCK = 128


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def matches(text: Column, pattern: str, context: int = 0) -> Column:
    """Every leftmost, non-overlapping match in ``text``: array of (start, end, value, before), in code points."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    empty = F.array().cast(MATCHES)

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["between"])
        end = start + F.length(pair["value"])
        before = F.right(pair["between"], F.lit(context)) if context else F.lit("")
        found = F.struct(start.cast("bigint").alias("start"), end.cast("bigint").alias("end"), pair["value"].alias("value"),
                         before.alias("before"))
        return F.struct(end.cast("bigint").alias("at"), F.concat(done["found"], F.array(found)).alias("found"))

    def moved(block: Column, by: Column) -> Column:
        return F.transform(block["found"], lambda span: F.struct(
            (span["start"] + by).alias("start"), (span["end"] + by).alias("end"), span["value"].alias("value"), span["before"].alias("before")))

    def placed(pairs: Column) -> Column:
        nothing = F.struct(F.lit(0).cast("bigint").alias("at"), empty.alias("found"))
        numbers = F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / SPANS_IN_BLOCK).cast("int"))
        return F.transform(numbers, lambda i: F.aggregate(F.slice(pairs, i * SPANS_IN_BLOCK + 1, SPANS_IN_BLOCK), nothing, add))

    def joined(blocks: Column) -> Column:
        starts = F.aggregate(blocks, F.array(F.lit(0).cast("bigint")), lambda so_far, block: F.concat(
            so_far, F.array(F.element_at(so_far, -1) + block["at"])))
        return F.flatten(F.zip_with(blocks, F.slice(starts, 1, F.size(blocks)), moved))

    pairs = F.zip_with(values, F.slice(between, 1, F.size(values)),
                       lambda value, part: F.struct(value.alias("value"), part.alias("between")))
    # Each match is placed after those of its block, then each block after the earlier ones: adding to one
    # list of all matches would copy it every time.  The lists of one element hold each step's result for the next.
    blocks = F.transform(F.array(pairs), placed)
    return F.when(F.size(values) > 0, F.get(F.transform(blocks, joined), 0)).otherwise(empty)


HOLDS = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(IP_PARTS),
    "card": lambda value: F.length(digits(value)).between(13, 19) & F.call_function("luhn_check", digits(value)),
    "phone": lambda value: F.length(digits(value)).between(9, 15),
}
#: What a text must contain for a search to be worth while.
NEEDS = {"email": "@", "phone": "+"}


def base_spans(text: Column) -> dict[str, Column]:
    """For each base kind the spans in ``text`` that keep its rule; failing matches are dropped, not retried."""
    out = {}
    for kind, pattern in BASE.items():
        worth = text.contains(NEEDS[kind]) if kind in NEEDS else text.rlike("[0-9][0-9. -]*[0-9]")
        holds = HOLDS[kind]
        found = F.filter(matches(text, pattern), lambda span: holds(span["value"]))
        out[kind] = F.when(worth, found).otherwise(F.array().cast(MATCHES))
    return out


def feature_bits(kind: str, value: Column, before: Column) -> Column:
    """The features of a span as a number, one bit each."""
    total = F.lit(0)
    for place, holds in enumerate(FEATURES.values()):
        total = total + F.when(holds(kind, value, before), 1 << place).otherwise(0)
    return total


def surely(kind: str, value: Column, before: Column) -> Column:
    """Whether a span is plainly a secret: named before as one, or an access key by its fixed form.

    Short values need more than a name, as in ``the secret garden`` or ``account 7``.
    """
    if kind == "account":
        return named(before, f"(?:{SECRET_NAMES}|{NUMBER_NAMES})")
    if kind == "number":
        return named(before, f"(?:{SECRET_NAMES}|{NUMBER_NAMES})") & (F.length(digits(value)) >= 6)
    long = named(before, f"(?:{SECRET_NAMES}|{NUMBER_NAMES})") & (F.length(value) >= 12) & value.rlike("[0-9]")
    password = named(before, "(?:password|passwd|pwd)") & (before.rlike("[=:]") | value.rlike("[0-9]"))
    told = named(before, SECRET_NAMES) & before.rlike(r"[=:]|\b(?:is|was)\b") & value.rlike("[0-9!@#$%^&*+=/_~]")
    return long | password | told | value.rlike("^AKIA[0-9A-Z]{16}$")


def proposed_spans(text: Column) -> Column:
    """Spans of all generators, with their kind and features; they may overlap one another."""
    def described(kind: str, span: Column) -> Column:
        name = F.regexp_extract(span["value"], f"^{NAMING}", 0)
        value = F.substring(span["value"], F.length(name) + 1, F.length(span["value"]))
        return F.struct(F.lit(kind).alias("kind"), (span["start"] + F.length(name)).alias("start"), span["end"].alias("end"),
                        value.alias("value"), F.when(name != "", name).otherwise(span["before"]).alias("before"))

    def judged(kind: str, span: Column) -> Column:
        value, before = span["value"], span["before"]
        return F.struct(*[span[name].alias(name) for name in ("kind", "start", "end", "value", "before")],
                        feature_bits(kind, value, before).alias("bits"), surely(kind, value, before).alias("sure"))

    def found(kind: str, pattern: str) -> Column:
        worth = text.rlike(f"[0-9]|(?i:{SECRET_NAMES})" if kind == "secret" else "[0-9]")
        spans = F.when(worth, matches(text, pattern, CONTEXT)).otherwise(F.array().cast(MATCHES))
        return F.transform(F.transform(spans, lambda span: described(kind, span)), lambda span: judged(kind, span))

    return F.concat(*[found(kind, pattern) for kind, pattern in PROPOSED.items()])


class Trees(NamedTuple):
    """Boosted trees of depth two over yes-or-no features: (first, second if no, second if yes, four values)."""

    trees: list[tuple[int, int, int, tuple[float, float, float, float]]]
    threshold: float


def bit(feature: str) -> int:
    return 1 << list(FEATURES).index(feature)


NAMED = bit("named_secret") | bit("named_number")


def leaves(features: np.ndarray, tree: tuple) -> np.ndarray:
    first, if_no, if_yes, _ = tree
    top = features[:, first]
    return 2 * top + np.where(top == 1, features[:, if_yes], features[:, if_no])


def boost(features: np.ndarray, yes: np.ndarray, no: np.ndarray, rounds: int = 30, rate: float = 0.3) -> list[tuple]:
    """Gradient boosting on log-loss over distinct feature rows with their numbers of positive and negative spans."""
    score, trees, width = np.zeros(len(features)), [], features.shape[1]
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-score))
        gradient = yes * (1 - chance) - no * chance
        curvature = (yes + no) * chance * (1 - chance)

        def gain(members: np.ndarray) -> float:
            return gradient[members].sum() ** 2 / (curvature[members].sum() + 1.0)

        def best_split(members: np.ndarray) -> tuple[float, int]:
            return max((gain(members & (features[:, f] == 0)) + gain(members & (features[:, f] == 1)), -f)
                       for f in range(width))

        options = []
        for first in range(width):
            sides = [best_split(features[:, first] == side) for side in (0, 1)]
            options.append((sides[0][0] + sides[1][0], -first, -sides[0][1], -sides[1][1]))
        _, first, if_no, if_yes = max(options)
        tree = (-first, if_no, if_yes, ())
        leaf = leaves(features, tree)
        values = tuple(float(rate * gradient[leaf == n].sum() / (curvature[leaf == n].sum() + 1.0)) for n in range(4))
        trees.append((*tree[:3], values))
        score += np.array(values)[leaf]
    return trees


def scores(features: np.ndarray, trees: list[tuple]) -> np.ndarray:
    return sum((np.array(tree[3])[leaves(features, tree)] for tree in trees), np.zeros(len(features)))


def bits_of(numbers: np.ndarray) -> np.ndarray:
    """One row of features for each number made by ``feature_bits``."""
    return numbers[:, None] >> np.arange(len(FEATURES)) & 1


def lowest_score(score: np.ndarray, yes: np.ndarray, no: np.ndarray, precision: float) -> float:
    """The lowest score at which ``precision`` of the spans with that score or more are positive; infinite if none."""
    order = np.argsort(-score, kind="stable")
    score, right, every = score[order], yes[order].cumsum(), (yes + no)[order].cumsum()
    good = np.flatnonzero((right >= precision * every) & np.append(score[1:] < score[:-1], True))
    return float(score[good[-1]]) if len(good) else float("inf")


def fit_trees(candidates: DataFrame, precision: float = 0.95, folds: int = 5) -> Trees:
    """Trees and threshold from all candidate spans of a corpus.

    Spans that are ``sure`` are positive.  Numbers that fail the rules of cards and
    words with few digits and no such name are negative.  The rest has no label.
    Copies of a value count once.  The values are dealt into ``folds`` by hash, and
    each fold is scored by trees that learned from the others; the threshold is the
    lowest score at which ``precision`` of those accepted are positive.  Where all
    positive values share a fold, nothing can be held out, and the final trees'
    own scores set it.  The driver gets one row per fold and combination of
    features, whatever the size.
    """
    plain = ~F.col("before").rlike(r"[=:]\W*$") & F.col("value").rlike("^[A-Za-z]*[0-9]{1,3}[A-Za-z]*$|[a-z]{6}|^[0-9 .-]+$")
    labelled = candidates.select("bits", F.xxhash64("value").alias("hash"), F.when(F.col("sure"), 1).when(plain, 0).alias("label"))
    values = labelled.filter("label IS NOT NULL").distinct()
    table = np.array([tuple(row) for row in values.groupBy("bits", F.pmod("hash", F.lit(folds)).alias("fold")).agg(
        F.sum("label"), F.sum(1 - F.col("label"))).orderBy("bits", "fold").collect()], dtype=np.int64).reshape(-1, 4)
    # A secret or an account has its form without a name too; a plain number means nothing without one.
    unnamed = table[(table[:, 2] > 0) & (table[:, 0] & bit("number") == 0) & (table[:, 0] & NAMED != 0)]
    unnamed = unnamed * [1, 1, 1, 0] & [~NAMED, -1, -1, -1]
    numbers, fold, yes, no = np.concatenate([table, unnamed]).T
    if not yes.sum():
        return Trees([], float("inf"))
    features = bits_of(numbers)
    trees = boost(features, yes, no)
    score = scores(features, trees)
    if len(np.unique(fold[yes > 0])) > 1:
        for n in np.unique(fold):
            held = fold == n
            score[held] = scores(features[held], boost(features[~held], yes[~held], no[~held]))
    return Trees(trees, lowest_score(score, yes, no, precision))


def accepted(spans: Column, trees: Trees) -> Column:
    """The proposed spans that are sure or that the trees accept.

    There are only ``2 ** len(FEATURES)`` combinations of features, so the trees are
    evaluated on each once; spans look their combination up.
    """
    every = np.arange(1 << len(FEATURES))
    score = scores(bits_of(every), trees.trees)
    table = F.lit(bytearray(score >= trees.threshold))
    return F.filter(spans, lambda span: span["sure"] | (F.substring(table, span["bits"] + 1, F.lit(1)) == F.lit(bytearray([1]))))


SPAN = "array<struct<kind:string,start:bigint,end:bigint>>"


def labelled_spans(base: dict[str, Column], added: Column) -> Column:
    """Base spans by kind and start, then accepted ones: an array of (kind, start, end)."""
    def named(spans: Column, kind: Column | None) -> Column:
        return F.transform(spans, lambda span: F.struct(
            (span["kind"] if kind is None else kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end")))

    parts = [named(spans, F.lit(kind)) for kind, spans in base.items()]
    return F.concat(*parts, F.coalesce(named(added, None), F.array().cast(SPAN)))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> tuple[DataFrame, Trees]:
    """Per document ``id``, the base kinds (arrays of spans) and ``added`` (spans the trees accept); and the trees.

    NULL and empty texts have no spans.  Texts are searched once; what is found is
    stored in the shared folder, and the trees are fitted and applied from there.
    """
    spark = docs.sparkSession
    text = F.coalesce(docs[text_column], F.lit(""))
    found = docs.select(docs[id_column].alias("id"), *[spans.alias(kind) for kind, spans in base_spans(text).items()],
                        proposed_spans(text).alias("proposed"))
    stored = scratch(spark, "spans")
    found.write.parquet(stored)
    found = spark.read.schema(found.schema).parquet(stored)
    trees = fit_trees(found.select(F.explode("proposed").alias("span")).select("span.*"))
    return found.select("id", *BASE, accepted(F.col("proposed"), trees).alias("added")), trees


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by the kind of its first: ``[EMAIL]``."""
    ordered = F.array_sort(F.transform(spans, lambda span: F.struct(
        span["start"].alias("start"), span["end"].alias("end"), span["kind"].alias("kind"))))

    def replace(done: Column, span: Column) -> Column:
        gap = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        fresh = F.concat(done["out"], gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= done["at"], fresh).otherwise(done["out"]).alias("out"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))
    whole = F.aggregate(ordered, start, replace, lambda done: F.concat(
        done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def redact_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with all personal data found in ``text_column`` replaced by its kind; other texts stay as they are."""
    _, trees = find_personal_data(docs, id_column, text_column)
    text = docs[text_column]
    spans = labelled_spans(base_spans(text), accepted(proposed_spans(text), trees))
    return docs.select(*[(redacted(text, spans) if name == text_column else docs[name]).alias(name) for name in docs.columns])
