"""People with accounts at two sites, found although the sites spell their names differently.

The sites agree on a person's name, but not on its form: parts come in another
order, with other separators, letter case and accents, with a number of the
site's own, or with a slip of one letter.  A name is therefore compared by its
letters alone, in each order that turning its parts round gives.

Names within one edit of each other share a text with one letter left out of
each.  Listing these texts turns the search into an ordinary equality join,
which Spark shuffles by text, so no account is compared with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accented letters and their plain forms, place by place.
ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
PLAIN = "aaaaaaceeeeiiiinoooooouuuuyy"

EDITS_FROM = 8  # shorter names must agree letter by letter, or most short names would be near others


def name_parts(account: Column) -> Column:
    """The parts of an account name that are letters, in lower case and without accents."""
    plain = F.regexp_replace(F.translate(F.lower(account), ACCENTED, PLAIN), r"\p{M}", "")
    return F.filter(F.split(plain, r"[^\p{L}]+"), lambda part: part != "")


def _turned(parts: Column) -> Column:
    """The letters of a name in each order that turning its parts round gives."""
    orders = F.transform(
        parts, lambda _, i: F.array_join(F.concat(F.slice(parts, i + 1, F.size(parts)), F.slice(parts, F.lit(1), i)), "")
    )
    return F.array_sort(F.array_distinct(orders))


def _with_one_left_out(letters: Column) -> Column:
    """A name and, if it is long enough for edits, every text that leaves one of its letters out."""
    cut = F.transform(
        F.sequence(F.lit(1), F.length(letters)),
        lambda i: F.concat(F.substring(letters, F.lit(1), i - 1), F.substring(letters, i + 1, F.length(letters))),
    )
    no_cut = F.array().cast("array<string>")
    return F.array_distinct(F.concat(F.array(letters), F.when(F.length(letters) >= EDITS_FROM, cut).otherwise(no_cut)))


def _accounts(df: DataFrame, account: str) -> DataFrame:
    """(account, parts): each distinct account that has letters.

    Accounts are few and their rows many.  Spark would move the test for letters
    before a plain ``distinct`` and take the name of every row apart; a condition
    on the number of rows keeps it behind the count.
    """
    counted = df.select(F.col(account).alias("account")).where(F.col("account").isNotNull()).groupBy("account").agg(F.count(F.lit(1)).alias("rows"))
    once = F.when(F.col("rows") > 0, F.col("account"))
    return counted.select("account", name_parts(once).alias("parts")).where(F.size("parts") > 0)


def matching_accounts(here: DataFrame, there: DataFrame, here_account: str = "username", there_account: str = "username") -> DataFrame:
    """there_account, here_account, edits, candidates: the account ``here`` whose name is nearest, for each one ``there`` that has any.

    Names match when they differ by at most one inserted, deleted or replaced
    letter, and by none if one of them has fewer than eight letters.  Of equally near accounts the
    first in binary order is given; ``candidates`` says how many there are in
    all, so that common names can be checked by hand.  Accounts that share a
    name are counted before the join, so a very common name costs one row on each side.
    """
    here_people = (
        _accounts(here, here_account)
        .groupBy(_turned(F.col("parts")).alias("orders"))
        .agg(F.min("account").alias("first"), F.count(F.lit(1)).alias("accounts"))
        .withColumn("here_name", F.explode("orders"))
    )
    there_accounts = _accounts(there, there_account).select("account", F.array_join("parts", "").alias("name"))
    there_names = there_accounts.select("name").distinct()

    def listed(names: DataFrame, name: str) -> DataFrame:
        return names.withColumn("text", F.explode(_with_one_left_out(F.col(name))))

    allowed = F.when(F.least(F.length("name"), F.length("here_name")) >= EDITS_FROM, 1).otherwise(0)
    nearest = (
        listed(there_names, "name")
        .join(listed(here_people, "here_name"), "text")
        .withColumn("edits", F.levenshtein("name", "here_name"))
        .where(F.col("edits") <= allowed)
        .groupBy("name", "orders", "first", "accounts")
        .agg(F.min("edits").alias("edits"))
        .groupBy("name")
        .agg(F.min(F.struct("edits", "first")).alias("best"), F.sum("accounts").alias("candidates"))
    )
    return there_accounts.join(nearest, "name").select(
        F.col("account").alias("there_account"), F.col("best.first").alias("here_account"), F.col("best.edits").alias("edits"), "candidates"
    )
