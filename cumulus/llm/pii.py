"""Personal data in texts, by weak supervision and built-in SQL functions only.

Patterns propose spans of four kinds, and so do two of the labelers: cue words
propose the number after them, gazetteers what ends or begins with one of
their entries. Five labelers then vote on each span: the strict format, the
usual layout, a gazetteer, cue words nearby, and the characters around it.
The strict format has no opinion on spans that its pattern can't match.
Expectation-maximisation estimates how reliable each labeler is
from the counts of vote patterns (a few hundred rows at most, whatever the
corpus). A logistic classifier fitted to the resulting probabilities then
decides on spans whose strict format fails. Spans with a valid format always
stay.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.llm.common import id_and_text, read_documents, saved

MARK, NEUTRAL = "￿", "￾"  # neither occurs in any pattern
# A run of name characters is tried from its first character only (or from
# where the last match ended), so long runs cost linear time. Possessive
# repeats (++) match the same and need no stack.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must contain for a pattern to be tried at all.
NEEDED = {"email": "@", "ip": ".", "card": "", "phone": "+"}
# The second form of each layout is that of spans which cue words or gazetteers propose.
LAYOUTS = {
    "email": r"^[A-Za-z0-9._%+-]{1,64}@([A-Za-z0-9-]+\.)+[A-Za-z]{2,}$|(?i)^[a-z][a-z0-9._%+-]+\W+at\W+([a-z0-9-]+(\.|\W+dot\W+))+[a-z]{2,}$",
    "ip": r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$|(?i)^([0-9a-f]{1,4}::?){3,7}[0-9a-f]{1,4}$",
    "card": r"^([0-9]{15,16}|[0-9]{4}([ -][0-9]{4}){3})$|^[0-9]{4}([./][0-9]{4}){3}$",
    "phone": r"^\+[0-9]{1,3}[ -]?\(?[0-9]{2,4}\)?[ -]?[0-9]{3,4}[ -]?[0-9]{3,4}$|^\(?[0-9]{2,5}\)?([ .-]?[0-9]{2,8})*[ .-]?[0-9]{3,8}$|^0[0-9]([ .][0-9]{2}){4}$",
}
# Common top-level domains, first octets of public addresses, card issuers' first digits, country codes.
DOMAINS = "com|org|net|edu|gov|io|info|de|fr|es|it|nl|uk|eu|us|ca"
COUNTRY_CODES = "1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
NETWORKS = "2[0-9a-f]{3}|f[cd][0-9a-f]{2}|fe80"  # public, local and link addresses of version 6
GAZETTEERS = {
    "email": rf"(?i)\b({DOMAINS})$",
    "ip": rf"(?i)^(([1-9]|[1-9][0-9]|1[0-9][0-9]|2[01][0-9]|22[0-3])\.|({NETWORKS}):)",
    "card": r"^[3-6]",
    "phone": rf"^(\+|00)({COUNTRY_CODES})",
}
CUES = {
    "email": r"(?i)\b(e-?mail|mail|contact|write to|correo|courriel)\b",
    "ip": r"(?i)\b(ip|host|server|address|login|client)\b",
    "card": r"(?i)\b(card|credit|visa|mastercard|amex|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(phone|tel|call|mobile|fax|telefon|téléphone|teléfono)\b",
}
AT, DOT = r"(?:\x20?[\[(]at[\])]\x20?)", r"(?:\x20?[\[(]dot[\])]\x20?|\x20dot\x20)"
DATE = r"(?:19|20)[0-9]{2}[-./][0-9]{1,2}[-./]|[0-9]{1,2}[-./][0-9]{1,2}[-./](?:19|20)[0-9]{2}"
PHONE_CUE = r"(?<=\b(?:phone|tel|call|mobile|fax|telefon|téléphone|teléfono)\b[^0-9+\n]{0,12})"
# What a text must hold for the labelers' own search to be tried, and what they propose. None overlaps a match of PATTERNS
# of the same kind: written-out addresses have no @, addresses of version 6 no dots, phone numbers no plus sign.
PROPOSALS = {
    "email": (r"(?i)\Wat\W", rf"(?i)(?<![@a-z0-9._%+-])[a-z0-9._%+-]{{1,64}}+(?:{AT}(?:[a-z0-9-]{{1,63}}(?:{DOT}|\.))|\x20at\x20(?:[a-z0-9-]{{1,63}}{DOT}))"
                               rf"(?:[a-z0-9-]{{1,63}}(?:{DOT}|\.)){{0,4}}(?:{DOMAINS})(?![a-z0-9-])"),
    "ip": (r"(?i):[0-9a-f]", rf"(?i)(?<![\w:.])(?:{NETWORKS})(?:::?[0-9a-f]{{1,4}}){{2,7}}(?![\w:])"),
    "card": (r"[0-9][./][0-9]{4}[./]", r"(?<![0-9./])[3-6][0-9]{3}(?:[./][0-9]{4}){3}(?![0-9./][0-9])"),
    "phone": (r"00[1-9]|" + CUES["phone"], rf"(?=[0-9(])(?<![0-9+(])(?!{DATE})(?:{PHONE_CUE}|(?=00(?:{COUNTRY_CODES})))\(?[0-9](?:[\x20().-]{{0,2}}[0-9]){{6,14}}(?![0-9])"),
}
VOTES = ("format_vote", "layout_vote", "list_vote", "cue_vote", "edge_vote")
CONTEXT = 24


def by_kind(of: dict[str, Column]) -> Column:
    """The expression of the row's kind."""
    chosen = F.lit(None)
    for kind, value in of.items():
        chosen = F.when(F.col("kind") == kind, value).otherwise(chosen)
    return chosen


def valid_format() -> Column:
    """Whether a match keeps the strict rules of its kind."""
    match = F.col("match")
    digits = F.regexp_replace(match, "[^0-9]", "")
    small = F.forall(F.split(match, r"\."), lambda p: F.ltrim(p, F.lit("0")).rlike("^([0-9]{0,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"))
    return by_kind({"email": F.lit(True), "ip": small,
                    "card": F.length(digits).between(13, 19) & F.call_function("luhn_check", digits),
                    "phone": F.length(digits).between(9, 15)})


def candidates(texts: DataFrame) -> DataFrame:
    """Every match of a pattern or proposal, with its position in code points and the characters around it.

    Each match is put between marks, so that one pass of the pattern gives
    both the matches and, from the lengths of the pieces, their positions.
    """
    clean = F.when(F.contains("text", F.lit(MARK)), F.translate("text", MARK, NEUTRAL)).otherwise(F.col("text"))

    def pieces(kind: str, proposed: bool) -> Column:
        pattern = PROPOSALS[kind][1] if proposed else PATTERNS[kind]
        needed = F.col("text").rlike(PROPOSALS[kind][0]) if proposed else F.contains("text", F.lit(NEEDED[kind]))
        marked = F.regexp_replace(clean, F.lit(pattern), F.lit(f"{MARK}$0{MARK}"))
        tried = F.when(needed, F.split(marked, MARK))
        described = F.transform(tried, lambda p, i: F.struct(
            F.length(p).alias("size"), F.when(i % 2 == 1, p).alias("match"),
            F.left(p, F.lit(CONTEXT)).alias("head"), F.right(p, F.lit(CONTEXT)).alias("tail")))
        return F.struct(F.lit(kind).alias("kind"), F.lit(proposed).alias("proposed"), described.alias("pieces"))

    searches = [pieces(kind, proposed) for kind in PATTERNS for proposed in (False, True)]
    found = texts.select("doc_id", "text_key", F.inline(F.filter(F.array(*searches), lambda x: F.size(x["pieces"]) > 1)))
    key = ["doc_id", "text_key", "kind", "proposed"]
    order = Window.partitionBy(*key).orderBy("pos")
    rows = (saved(found, "marked_texts").dropDuplicates(key)
            .select(*key, F.posexplode("pieces").alias("pos", "piece")).select(*key, "pos", "piece.*"))
    return (rows.withColumns({"end": F.sum("size").over(order), "before": F.lag("tail").over(order), "after": F.lead("head").over(order)})
            .filter("match is not null")
            .select(*key, (F.col("end") - F.col("size")).alias("start"), "end", "match", "before", "after"))


def voted(spans: DataFrame) -> DataFrame:
    """Add each labeler's vote: 1 for personal data, -1 against, 0 for no opinion."""
    def vote(yes: Column, no: int) -> Column:
        return F.when(yes, 1).otherwise(no)

    match, around = F.col("match"), F.concat_ws(" ", "before", "after")
    inside = F.col("before").rlike(r"[\p{L}0-9_]$") | F.col("after").rlike(r"^[\p{L}0-9_]")
    return spans.withColumn("valid", ~F.col("proposed") & valid_format()).withColumns({
        "format_vote": F.when(F.col("proposed"), 0).otherwise(vote(F.col("valid"), -1)),
        "layout_vote": vote(by_kind({k: match.rlike(p) for k, p in LAYOUTS.items()}), -1),
        "list_vote": vote(by_kind({k: match.rlike(p) for k, p in GAZETTEERS.items()}), 0),
        "cue_vote": vote(by_kind({k: around.rlike(p) for k, p in CUES.items()}), 0),
        "edge_vote": vote(~inside, -1)})


def estimate(kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern marks personal data, by expectation-maximisation.

    Given the truth, labelers vote independently; their vote rates and the
    share of personal data in each kind are estimated together.
    """
    truth = 1 / (1 + np.exp(-votes.sum(axis=1)))
    for _ in range(rounds):
        odds = np.zeros(len(counts))
        for kind in np.unique(kinds):
            own = kinds == kind
            odds[own] = np.log((truth * counts)[own].sum() + 1) - np.log(((1 - truth) * counts)[own].sum() + 1)
        for labeler in votes.T:
            for value in (-1, 0, 1):
                said = labeler == value
                for weight, sign in ((truth * counts, 1), ((1 - truth) * counts, -1)):
                    odds[said] += sign * np.log((weight[said].sum() + 1) / (weight.sum() + 3))
        truth = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return truth


def fit_classifier(patterns: list) -> tuple[float, dict[str, dict]]:
    """Weights of a logistic classifier over kind and votes, from (kind, votes..., count) rows."""
    names = ["kind", *VOTES]
    values = [(n, v) for i, n in enumerate(names) for v in sorted({p[i] for p in patterns})]
    if not patterns:
        return 0.0, {}
    counts = np.array([p[-1] for p in patterns], float)
    truth = estimate(np.array([p[0] for p in patterns]), np.array([p[1:-1] for p in patterns]), counts)
    x = np.array([[1.0, *(p[names.index(n)] == v for n, v in values)] for p in patterns], float)
    share, weights = counts / counts.sum(), np.zeros(len(values) + 1)
    for _ in range(2_000):
        weights -= x.T @ (share * (1 / (1 + np.exp(-x @ weights)) - truth)) + 1e-4 * weights
    found: dict[str, dict] = {}
    for (name, value), weight in zip(values, weights[1:]):
        found.setdefault(name, {})[value] = float(weight)
    return float(weights[0]), found


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) per document: emails, IP addresses, card and phone numbers.

    A span has kind, start, end (code points, end exclusive), match and valid,
    which says that it keeps the strict format of its kind; the others were
    added by the classifier, such as written-out addresses (`ann at mail dot
    org`) or phone numbers without a country code after a word like "call". Spans are ordered by kind, then start. Null and
    empty texts have none. Every row gives a row, repeated and null doc_ids
    too; an empty table gives an empty table. Other columns are not read.
    """
    texts = id_and_text(docs).withColumn("text_key", F.xxhash64("text"))
    spans = saved(voted(candidates(texts)), "voted_spans")
    base, weights = fit_classifier([tuple(r) for r in spans.groupBy("kind", *VOTES).count().orderBy("kind", *VOTES).collect()])
    score = F.lit(base)
    for name, of in weights.items():
        for value, weight in of.items():
            score = score + F.when(F.col(name) == value, weight).otherwise(0.0)
    place = by_kind({k: F.lit(i) for i, k in enumerate(PATTERNS)})
    kept = (spans.filter(F.col("valid") | (score >= 0))
            .groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
            .agg(F.array_sort(F.collect_list(F.struct(place.alias("place"), "start", "end", "kind", "match", "valid"))).alias("spans")))
    whole = texts.select("doc_id", "text_key").join(
        kept, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")
    return whole.select("doc_id", F.coalesce("spans", F.filter(F.array(F.struct(
        F.lit(0).alias("place"), F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("end"), F.lit("").alias("kind"),
        F.lit("").alias("match"), F.lit(True).alias("valid"))), lambda _: F.lit(False))).alias("spans"))


def personal_data_digest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: strictly valid spans of each kind, a digest of those, and all spans as text."""
    found = find_personal_data(read_documents(spark, source_dir))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count_of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["valid"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count_of, PATTERNS),
                        F.sha2(written(F.filter("spans", lambda s: s["valid"])), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))
