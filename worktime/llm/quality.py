"""Line-first quality cleaning with built-in expressions only.

Each line of a text is judged on its own: its punctuation, whether it is a
navigation bar, whether it is page boilerplate.  Failing lines are removed, and
a document that loses too much of its text is rejected.  Documents that are
too short or mostly repeat themselves are rejected before that.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worktime.llm.text import WORD, words

#: Phrases that mark page furniture when they stand in a short line, in English, French, German and Spanish.
BOILERPLATE = (
    "accept all cookies",
    "all rights reserved",
    "back to top",
    "click here",
    "cookie policy",
    "enable javascript",
    "forgot your password",
    "lorem ipsum",
    "powered by wordpress",
    "privacy policy",
    "share on facebook",
    "sign up for our newsletter",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "this site uses cookies",
    "use of cookies",
    "accepter les cookies",
    "aller au contenu",
    "cliquez ici",
    "conditions d'utilisation",
    "haut de page",
    "mentions légales",
    "mot de passe oublié",
    "politique de confidentialité",
    "tous droits réservés",
    "akzeptieren sie cookies",
    "alle cookies akzeptieren",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
    "hier klicken",
    "nach oben scrollen",
    "newsletter abonnieren",
    "nutzungsbedingungen",
    "passwort vergessen",
    "zum inhalt springen",
    "aceptar las cookies",
    "aviso legal",
    "haga clic aquí",
    "ir al contenido",
    "política de cookies",
    "política de privacidad",
    "términos de uso",
    "todos los derechos reservados",
    "volver arriba",
)

#: Marks that stick to the end of words in spam: three equal symbols, or several exclamation or question marks.
ODD_MARK = r"[\p{L}\p{N}.,](?:([#*$%&<>=~^|])\1\1|[!?]{2,})(?!\S)"
SEPARATOR = r"(?<!\S)[|\u00BB\u203A\u2022\u00B7>](?!\S)"
#: Navigation bars begin with an item's name; shell commands, guards and table rows don't.
TITLED = r"^\s*[\p{Lu}\p{Lt}\p{Lo}\p{N}]"
TABLE_ROW = r"^\s*\|"


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 10
    max_repeated_percent: int = 20  # words inside repeated windows, of all words
    window_words: int = 5
    min_marks: int = 3  # fewer odd marks never fail a line, however short it is
    max_odd_marks: float = 0.1  # words with odd marks, of all words of a line
    min_separators: int = 2
    max_separators: float = 0.15  # navigation separators, per word of a line
    min_bare_separators: int = 4  # for lines that begin in lower case, as commands do
    max_bare_separators: float = 0.35
    boilerplate_words: int = 25  # longer lines may mention a boilerplate phrase
    max_lost: float = 0.5  # share of a text's word characters that failing lines may hold


def _line_fails(line: Column, rules: QualityRules) -> Column:
    """Whether a line is full of odd marks, a navigation bar or page boilerplate.

    A few marks or a single separator prove nothing, so emphasis, tables and code stay.
    """
    n = F.greatest(F.regexp_count(line, F.lit(WORD)), F.lit(1))
    odd_marks = F.regexp_count(line, F.lit(ODD_MARK))
    separators = F.regexp_count(line, F.lit(SEPARATOR))
    furniture = F.lower(line).rlike("|".join(BOILERPLATE))

    def at_least(marks: Column, number: int, share: float) -> Column:
        return marks >= F.greatest(F.lit(number), share * n)

    return (
        at_least(odd_marks, rules.min_marks, rules.max_odd_marks)
        | (at_least(separators, rules.min_separators, rules.max_separators) & line.rlike(TITLED))
        | (at_least(separators, rules.min_bare_separators, rules.max_bare_separators) & ~line.rlike(TABLE_ROW))
        | ((n <= rules.boilerplate_words) & furniture)
    )


def quality_signals(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """``docs`` with text statistics, a verdict and the cleaned text.

    New columns: n_words, word_chars (code points in words), n_symbols,
    n_dup_lines (lines equal to an earlier one), n_repeat_words (words inside a
    five-word sequence found twice or more), base_failed, lost (the share of the
    text in failing lines), kept, and cleaned_text, the text without failing
    lines.  NULL and wordless texts have zeros and are rejected.  Columns of
    ``docs`` with these names are replaced.

    Repeated sequences are compared by a 64-bit hash.  Only texts in which one
    repeats are sorted: the starts of repeated sequences, in order, cover five
    words each, or as many as the next start leaves.
    """
    size = rules.window_words
    token = F.col("_words")
    first_windows = F.slice(token, 1, F.array_size(token) - size + 1)
    ranked, starts = F.col("_ranked"), F.col("_starts")
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    with_words = F.filter(F.col("_lines"), lambda x: x.rlike(WORD))
    new = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "lost", "kept", "cleaned_text")
    kept = [c for c in docs.columns if c not in new]
    source = docs.select("text", F.struct(*kept).alias("_doc"))

    counted = source.withColumns({"_words": words(F.col("text")), "_lines": lines}).withColumns(
        {
            "n_words": F.coalesce(F.array_size(token), F.lit(0)).cast("long"),
            "word_chars": F.coalesce(F.length(F.array_join(token, "")), F.lit(0)).cast("long"),
            "n_symbols": F.coalesce(F.regexp_count("text", F.lit("[#*$%&|<>]")), F.lit(0)).cast("long"),
            "_with_words": with_words,
            "_hashes": F.when(
                F.array_size(token) > size,
                F.transform(first_windows, lambda w, i: F.xxhash64(w, *[F.get(token, i + k) for k in range(1, size)])),
            ),
            "cleaned_text": F.array_join(F.filter(F.col("_lines"), lambda x: ~_line_fails(x, rules)), "\n"),
        }
    )
    hashes = F.col("_hashes")
    sequences = F.when(
        F.array_size(F.array_distinct(hashes)) < F.array_size(hashes),
        F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    repeated = F.filter(
        F.transform(
            ranked,
            lambda x, k: F.when((F.get(ranked, k - 1)["h"] == x["h"]) | (F.get(ranked, k + 1)["h"] == x["h"]), x["i"]),
        ),
        lambda i: i.isNotNull(),
    )
    covered = F.transform(starts, lambda s, i: F.least(F.lit(size), F.coalesce(F.get(starts, i + 1) - s, F.lit(size))))
    text_length = F.length(F.coalesce("text", F.lit("")))
    judged = (
        counted.withColumn("_ranked", sequences)
        .withColumn("_starts", F.sort_array(repeated))
        .withColumns(
            {
                "n_dup_lines": (F.array_size("_with_words") - F.array_size(F.array_distinct("_with_words"))).cast("long"),
                "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long"),
                "lost": F.coalesce(1 - F.try_divide(F.length("cleaned_text"), text_length), F.lit(0.0)),
            }
        )
        .withColumn(
            "base_failed",
            (F.col("n_words") < rules.min_words) | (100 * F.col("n_repeat_words") > rules.max_repeated_percent * F.col("n_words")),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= rules.max_lost))
    )
    # Unpacking a struct keeps later filters above the statistics; pushed below, they would compute them many times over.
    return judged.select(*[F.col("_doc")[c].alias(c) for c in kept], F.inline(F.array(F.struct(*new))))


def quality_report(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of every document, without its text."""
    return quality_signals(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost"
    )


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with failing lines taken out of ``text`` (and ``n_chars``, if there, set anew)."""
    judged = quality_signals(docs.select("text", F.struct(*docs.columns).alias("doc"))).where("kept")
    columns = {"text": F.col("cleaned_text"), "n_chars": F.length("cleaned_text").cast("long")}
    return judged.select(*[columns.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
