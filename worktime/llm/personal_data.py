"""Personal data in texts: fixed patterns, and weakly supervised spans beside them.

E-mail and IP addresses, card and phone numbers have patterns with checks and
are always found.  Other personal numbers and disguised addresses have no sure
pattern, so several labelers vote on every candidate: shapes, gazetteers of
prefixes and mail providers, and words before it.  A labeler may say yes, no or
nothing.  Expectation-maximisation estimates from their agreement how reliable
each one is, and a logistic classifier learns from the resulting probabilities
to decide by a span's own features.

Everything per text is a built-in expression.  The driver sees only the counts
of vote and feature patterns, whose number the labelers and features bound.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worktime.sources.workspace import new_run_dir

# Possessive forms of the plain patterns: they match the same, but never go back over a long run.
_LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

NUMBER = r"\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,}+"
DISGUISED_MAIL = r"[A-Za-z0-9._%+-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]{1,63})+"

KINDS = ("email", "ip", "card", "phone", "number", "mail")  # the last two are decided by the classifier

#: Calling codes written after an international 00 prefix.
CALLING_CODES = ("1", "20", "27", "30", "31", "32", "33", "34", "39", "41", "43", "44", "45", "46", "47", "48", "49", "52", "55", "61", "81", "86", "91")
#: Domains under which many people have their mail.
MAIL_PROVIDERS = ("aol", "gmail", "gmx", "hotmail", "icloud", "outlook", "proton", "web", "yahoo", "yandex")
#: Words before a personal number or address, and before other numbers.
PERSONAL_CONTEXT = ("account", "call", "cell", "contact", "email", "fax", "iban", "mail", "mobile", "passport", "phone", "ssn", "tel", "telephone", "whatsapp")
OTHER_CONTEXT = ("article", "catalogue", "chapter", "doi", "figure", "id", "invoice", "isbn", "issn", "item", "order", "page", "part", "patent", "serial", "version", "volume")
_CONTEXT_CHARS = 24


def _with(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_totals(sizes: Column, levels: int = 2) -> Column:
    """The sums of the first 1, 2, 3, ... elements of an integer array.

    Appending to an array copies it, which takes quadratic time on long ones.  So
    blocks of 64 are summed on their own, and the blocks before each block in the
    same way; two levels keep a million elements fast.
    """

    def sums(block: Column, start: Column) -> Column:
        begin = F.struct(start.cast("int").alias("total"), F.array().cast("array<int>").alias("sums"))

        def add(done: Column, size: Column) -> Column:
            total = done["total"] + size
            return F.struct(total.alias("total"), F.array_append(done["sums"], total).alias("sums"))

        return F.aggregate(block, begin, add, lambda done: done["sums"])

    if not levels:
        return sums(sizes, F.lit(0))

    def by_blocks(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda a, x: a + x))
        before = running_totals(totals, levels - 1)
        return _with(before, lambda b: F.flatten(F.transform(blocks, lambda block, i: sums(block, F.coalesce(F.get(b, i - 1), F.lit(0))))))

    firsts = F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / 64).cast("int"))
    blocks = F.transform(firsts, lambda k: F.slice(sizes, k * 64 + 1, F.lit(64)))
    return F.when(F.size(sizes) > 0, _with(blocks, by_blocks)).otherwise(F.array().cast("array<int>"))


def find_spans(text: Column, pattern: str) -> Column:
    """All matches of a pattern, left to right: start and end in code points, the text before and the match."""
    kind = "array<struct<start:int,end:int,before:string,found:string>>"

    def spans(parts: Column) -> Column:
        found, between = parts["found"], parts["between"]
        sizes = F.transform(found, lambda match, i: F.length(F.get(between, i)) + F.length(match))

        def at(ends: Column) -> Column:
            def span(match: Column, i: Column) -> Column:
                end = F.get(ends, i)
                before = F.right(F.get(between, i), F.lit(_CONTEXT_CHARS))
                return F.struct((end - F.length(match)).alias("start"), end.alias("end"), before.alias("before"), match.alias("found"))

            return F.transform(found, span)

        return _with(_with(sizes, lambda x: running_totals(x)), at)

    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("between"))
    return _with(parts, lambda p: F.when(F.size(p["found"]) > 0, spans(p)).otherwise(F.array().cast(kind)))


def _covered(spans: Column) -> Column:
    """Bytes that mark with an x which code points lie in ``spans``, which are in order and apart."""

    def piece(s: Column, i: Column) -> Column:
        gap = s["start"] - F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))
        return F.concat(F.repeat(F.lit("."), gap), F.repeat(F.lit("x"), s["end"] - s["start"]))

    return F.array_join(F.transform(spans, piece), "").cast("binary")


def passes_luhn(digits: Column) -> Column:
    """Whether a digit string has a valid Luhn check digit."""
    from_right = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(from_right, i, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(i % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _n_digits(found: Column, low: int, high: int) -> Column:
    return F.length(_digits(found)).between(low, high)


def _only(spans: Column, guard: Column, check) -> Column:
    """Spans that pass a check, as (start, end); texts that fail the cheap guard aren't searched."""
    kept = F.transform(F.filter(spans, lambda s: check(s["found"])), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    return F.when(guard, kept).otherwise(F.array().cast("array<struct<start:int,end:int>>"))


def _any_word(words: tuple[str, ...]) -> str:
    return rf"(?i)\b(?:{'|'.join(words)})\b[^A-Za-z0-9]*(?:[a-z]{{1,6}}[^A-Za-z0-9]+)?$"


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def _labelled(spans: Column, kind: str) -> Column:
    """Candidates with their votes (1, 0 or -1) and features (1 or 0)."""
    is_mail = kind == "mail"

    def label(s: Column) -> Column:
        found, before = s["found"], s["before"]
        personal, other = before.rlike(_any_word(PERSONAL_CONTEXT)), before.rlike(_any_word(OTHER_CONTEXT))
        if is_mail:
            shape = _vote(found.rlike(r"(?:\.|dot[\])]) ?[A-Za-z]{2,10}$"), found.rlike("[0-9]$"))
            gazetteer = _vote(found.rlike(rf"(?i)[\])] ?(?:{'|'.join(MAIL_PROVIDERS)})\b"), F.lit(False))
        else:
            grouped = found.rlike(r"^(?:\(?0[0-9]{1,4}\)?[ ./-]{1,2}[0-9]{2,}(?:[ ./-][0-9]{2,})*|[0-9]{3}-[0-9]{2}-[0-9]{4})$")
            dated = found.rlike(r"^[0-9]{4}([-./])[0-9]{1,2}\1[0-9]{1,2}|^[0-9]{1,2}([-./])[0-9]{1,2}\2[0-9]{2,4}\b|^[0-9]+$")
            shape = _vote(grouped, dated)
            gazetteer = _vote(found.rlike(rf"^00(?:{'|'.join(CALLING_CODES)})"), found.rlike("^97[89]"))
        features = [
            F.lit(is_mail),
            found.rlike(r"^\(?0"),
            found.rlike("[ ()./-]"),
            _n_digits(found, 7, 11),
            F.length(_digits(found)) >= 16,
            shape == 1,
            personal,
            other,
        ]
        return F.struct(
            s["start"].alias("start"),
            s["end"].alias("end"),
            F.lit(kind).alias("kind"),
            F.array(shape, gazetteer, _vote(personal, other)).alias("votes"),
            F.array(*[f.cast("int") for f in features]).alias("features"),
        )

    return F.transform(spans, label)


@dataclass(frozen=True)
class WeakSupervision:
    rounds: int = 50
    prior: float = 0.1  # share of candidates taken to be personal before any vote
    trust: float = 4.0  # weight of the belief that labelers are right more often than not, in votes
    accept: float = 0.8


def estimate_labels(patterns: list[tuple[tuple[int, ...], int]], how: WeakSupervision = WeakSupervision()) -> list[float]:
    """The probability that each vote pattern marks personal data, by expectation-maximisation.

    ``patterns`` has votes and their number of spans.  For each labeler and
    class it estimates how often the labeler says yes, no or nothing.
    """
    if not patterns:
        return []
    labelers = range(len(patterns[0][0]))
    believed = {1: {1: how.trust, -1: 0.1 * how.trust, 0: how.trust}, 0: {1: 0.1 * how.trust, -1: how.trust, 0: how.trust}}
    rates = [{c: {v: n / sum(b.values()) for v, n in b.items()} for c, b in believed.items()} for _ in labelers]
    share, belief = how.prior, []
    for _ in range(how.rounds):
        belief = []
        for votes, _n in patterns:
            odds = math.log(share / (1 - share)) + sum(math.log(rates[j][1][v] / rates[j][0][v]) for j, v in enumerate(votes))
            belief.append(1 / (1 + math.exp(-max(-40.0, min(40.0, odds)))))
        total = sum(n for _, n in patterns)
        share = (sum(p * n for p, (_, n) in zip(belief, patterns)) + 10 * how.prior) / (total + 10)
        for j in labelers:
            for c in (0, 1):
                counts = dict(believed[c])
                for p, (votes, n) in zip(belief, patterns):
                    counts[votes[j]] += n * (p if c else 1 - p)
                rates[j][c] = {v: n / sum(counts.values()) for v, n in counts.items()}
    return belief


def fit_classifier(rows: list[tuple[tuple[int, ...], float, int]], steps: int = 2_000, rate: float = 0.5) -> list[float]:
    """Logistic weights, the constant last, from (features, probability, number of spans)."""
    if not rows:
        return []
    total = sum(n for _, _, n in rows)
    weights = [0.0] * (len(rows[0][0]) + 1)
    for _ in range(steps):
        gradient = [1e-4 * w for w in weights]
        for features, wanted, n in rows:
            x = (*features, 1)
            score = sum(w * f for w, f in zip(weights, x))
            error = (1 / (1 + math.exp(-max(-40.0, min(40.0, score)))) - wanted) * n / total
            for i, f in enumerate(x):
                gradient[i] += error * f
        weights = [w - rate * g for w, g in zip(weights, gradient)]
    return weights


def _candidates(docs: DataFrame) -> DataFrame:
    """``doc`` of each row of ``docs`` (text, doc), with the sure spans of each kind and the labelled candidates."""
    text = F.coalesce("text", F.lit(""))
    has_digit = text.rlike("[0-9]")
    everything = F.lit(True)
    sure = {
        "email": _only(find_spans(text, EMAIL), text.contains("@"), lambda m: everything),
        "ip": _only(find_spans(text, IP), has_digit, lambda m: m.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        "card": _only(find_spans(text, CARD), has_digit, lambda m: _n_digits(m, 12, 19) & passes_luhn(_digits(m))),
        "phone": _only(find_spans(text, PHONE), text.contains("+"), lambda m: _n_digits(m, 9, 15)),
    }
    nothing = F.lit(None)
    open_spans = {
        "numbers": F.when(has_digit, _labelled(find_spans(text, NUMBER), "number")).otherwise(nothing),
        "mails": F.when(text.rlike(r"[\[(]at[\])]"), _labelled(find_spans(text, DISGUISED_MAIL), "mail")).otherwise(nothing),
    }
    return docs.select("doc", *[c.alias(k) for k, c in {**sure, **open_spans}.items()])


def personal_spans(docs: DataFrame, how: WeakSupervision = WeakSupervision()) -> DataFrame:
    """``docs`` without ``text``, with the number of sure spans of each kind, ``base`` and ``spans``.

    ``base`` (the sure ones) and ``spans`` (all) are arrays of (start, rank, end), in code points,
    ordered by start and kind; rank is the kind's place in ``KINDS``.  A span the
    classifier adds never overlaps a sure one.  NULL and empty texts have none.
    Columns of ``docs`` with the names of new ones are replaced.  Keep other
    columns few: all pass through the shared run folder once.
    """
    spark = docs.sparkSession
    staged = new_run_dir(spark, "spans")
    new = ("text", "base", "spans", *[f"n_{k}" for k in KINDS[:4]])
    kept = [c for c in docs.columns if c not in new]
    packed = F.struct(F.lit(True).alias("_row"), *[docs[f"`{c}`"] for c in kept]).alias("doc")
    _candidates(docs.select("text", packed)).write.parquet(staged)
    found = spark.read.parquet(staged)

    def ranked(column: str) -> Column:
        rank = F.lit(KINDS.index(column))
        return F.transform(column, lambda s: F.struct(s["start"].alias("start"), rank.alias("rank"), s["end"].alias("end")))

    base = F.array_sort(F.concat(*[ranked(k) for k in KINDS[:4]]))
    empty = F.array().cast(found.schema["numbers"].dataType)
    candidates = F.concat(F.coalesce("numbers", empty), F.coalesce("mails", empty))

    def outside(covered: Column) -> Column:
        def is_free(c: Column) -> Column:
            inside = [F.substring(covered[k], c["start"] + 1, c["end"] - c["start"]) for k in KINDS[:4]]
            return ~reduce(Column.__or__, [F.contains(part, F.lit(b"x")) for part in inside])

        return F.filter(candidates, is_free)

    masks = F.struct(*[_covered(F.col(k)).alias(k) for k in KINDS[:4]])
    free = F.when(F.size(candidates) > 0, _with(masks, outside)).otherwise(empty)
    with_base = found.withColumn("base", base).withColumn("_open", free)

    counts = with_base.select(F.explode("_open").alias("c")).groupBy("c.votes", "c.features").count().collect()
    belief = estimate_labels([(tuple(r["votes"]), r["count"]) for r in counts], how)
    weights = fit_classifier([(tuple(r["features"]), p, r["count"]) for r, p in zip(counts, belief)])

    def accepted(c: Column) -> Column:
        score = sum((F.get(c["features"], F.lit(i)) * w for i, w in enumerate(weights[:-1])), F.lit(weights[-1]))
        return score >= math.log(how.accept / (1 - how.accept))

    added = F.transform(
        F.filter("_open", accepted) if weights else F.filter("_open", lambda c: F.lit(False)),
        lambda c: F.struct(c["start"].alias("start"), F.when(c["kind"] == "mail", 5).otherwise(4).alias("rank"), c["end"].alias("end")),
    )
    sizes = [F.size(k).cast("long").alias(f"n_{k}") for k in KINDS[:4]]
    return with_base.select(*[F.col("doc")[c].alias(c) for c in kept], *sizes, "base", F.array_sort(F.concat("base", added)).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_email, n_ip, n_card, n_phone, the SHA-256 of its sure spans and all spans as text."""
    return personal_spans(docs.select("doc_id", "text")).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2(span_text(F.col("base")).cast("binary"), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans")
    )
