"""Products joined from the cleaned lists: by barcode, and by name where a list has none."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubsheets.functions.text import fold_i, trim_ws
from pubsheets.operators.records import DECIMAL_TEXT
from pubsheets.operators.sheets import union_all
from pubsheets.session import stage_table
from pubsheets.specs import preset

# Similarities that differ by less are the same.
SAME = 1e-9
# Where each list keeps its product's name and company.
PRODUCT_LISTS = {
    "licensed_products": ("licensed", "urun_adi", "ruhsat_sahibi_firma"),
    "active_erecete": ("active", "urun_adi", "firma_adi"),
    "inactive_erecete": ("inactive", "urun_adi", "firma_adi"),
}


def column_of(dataset: str, column: str) -> Column:
    """A column of a cleaned row in long form."""
    return F.get("values", F.lit(preset(dataset).output_columns.index(column)))


def _some(c: str) -> Column:
    return F.nullif(F.col(c), F.lit(""))


def product_master(cleaned: DataFrame) -> DataFrame:
    """One row per barcode: in which lists it is, its names, companies and reference prices.

    Prices carry no barcode and are found by exact name: names and prices meet as one
    row per pair, never as arrays, so a name that many products share is split like any other
    large join key. Arrays are distinct and in code-point order.
    """
    listed = union_all([
        cleaned.filter(F.col("dataset") == name).select(
            column_of(name, "barkod").alias("barkod"), F.lit(flag).alias("list"),
            column_of(name, title).alias("name"), column_of(name, company).alias("company"))
        for name, (flag, title, company) in PRODUCT_LISTS.items()]).filter(_some("barkod").isNotNull())
    rows = listed.select("barkod", "list", _some("name").alias("name"), _some("company").alias("company")).distinct()
    prices = cleaned.filter(F.col("dataset") == "prices").select(
        column_of("prices", "ilac_adi").alias("name"), column_of("prices", "gercek_kaynak_fiyat").alias("price"))
    prices = prices.select(_some("name").alias("name"), _some("price").alias("price")).dropna().distinct()
    priced = rows.select("barkod", "name").dropna().distinct().join(prices, "name").select("barkod", "price")
    both = rows.unionByName(priced, allowMissingColumns=True)
    return both.groupBy("barkod").agg(
        *[F.coalesce(F.bool_or(F.col("list") == flag), F.lit(False)).alias(flag) for flag, *_ in PRODUCT_LISTS.values()],
        *[F.sort_array(F.collect_set(c)).alias(out) for c, out in (("name", "names"), ("company", "companies"), ("price", "prices"))])


def price_of(text: Column) -> Column:
    """A price as a number above 0, else null: '1.234,50 TL' is 1234.5, and so is '1234.50'."""
    plain = trim_ws(F.regexp_replace(text, r"TL$", ""))
    plain = F.when(plain.contains(","), F.translate(plain, ",.", ".")).otherwise(plain)
    number = F.when(plain.rlike(DECIMAL_TEXT), plain.try_cast("double"))
    return F.when(number > 0, number)


def cheapest_equivalents(cleaned: DataFrame) -> DataFrame:
    """Per licensed medicine and active ingredient its lowest price, and the cheapest medicines with that ingredient."""
    medicines = cleaned.filter(F.col("dataset") == "licensed_products").select(
        column_of("licensed_products", "etkin_madde").alias("etkin_madde"), column_of("licensed_products", "urun_adi").alias("urun_adi"))
    medicines = medicines.filter(_some("etkin_madde").isNotNull() & _some("urun_adi").isNotNull()).distinct()
    prices = cleaned.filter(F.col("dataset") == "prices").groupBy(column_of("prices", "ilac_adi").alias("urun_adi")).agg(
        F.min(price_of(column_of("prices", "gercek_kaynak_fiyat"))).alias("price"))
    priced = medicines.join(prices, "urun_adi", "left")
    lowest = priced.groupBy("etkin_madde").agg(F.count(F.lit(1)).alias("n_products"), F.min("price").alias("cheapest_price"))
    at_lowest = priced.join(lowest, "etkin_madde").filter(F.col("price") == F.col("cheapest_price"))
    names = at_lowest.groupBy("etkin_madde").agg(F.sort_array(F.collect_set("urun_adi")).alias("cheapest"))
    full = priced.join(lowest.join(names, "etkin_madde", "left"), "etkin_madde")
    none = F.array().cast("array<string>")
    return full.select("etkin_madde", "urun_adi", "price", "n_products", "cheapest_price", F.coalesce("cheapest", none).alias("cheapest"))


def _distinct_names(cleaned: DataFrame, lists: dict[str, str]) -> DataFrame:
    """The distinct names in a column of each dataset."""
    return union_all([cleaned.filter(F.col("dataset") == d).select(column_of(d, c).alias("name")) for d, c in lists.items()]).dropna().distinct()


def link_names(names: DataFrame, others: DataFrame, least: float = 0.5) -> DataFrame:
    """Each name with the most similar of the other names: name, match and similarity; ties all stay.

    Both tables have a distinct, non-null ``name``. Similarity is the weight of the words two
    names share by that of the words in either, where a rare word weighs more than a frequent one.
    Matches have the same numbers equally often, as these tell strengths and pack sizes apart, and
    a similarity of ``least`` or more. A name without a match has null for both.

    Names meet by their numbers and one word. Sorted from rare to frequent, the words of a name that
    weigh more than ``1 - least`` of it in total must hold one that any match has too, so frequent words
    like "tablet" rarely bring names together, and no match is lost.
    """
    folded = F.upper(fold_i("name"))
    both = union_all([names.select("name", F.lit(True).alias("own")), others.select("name", F.lit(False).alias("own"))])
    parts = both.select(
        "name", "own", F.array_distinct(F.regexp_extract_all(folded, F.lit(r"(\p{L}+)"))).alias("words"),
        F.array_join(F.array_sort(F.regexp_extract_all(folded, F.lit("([0-9]+)"))), " ").alias("numbers"))
    parts = stage_table(parts.filter(F.size("words") > 0), "name-words")
    n_names = both.select("name").distinct().count()
    # A name in both tables counts once.
    weights = parts.select("name", "words").dropDuplicates(["name"]).select(F.explode("words").alias("word")).groupBy("word").agg(
        F.log(1 + F.lit(float(n_names)) / F.count(F.lit(1))).alias("weight"))
    weighed = parts.select("name", "own", "numbers", F.explode("words").alias("word")).join(weights, "word").groupBy("name", "own", "numbers").agg(
        F.sort_array(F.collect_list(F.struct("weight", "word")), asc=False).alias("words"))
    total = lambda words: F.aggregate(words, F.lit(0.0), lambda sum_, w: sum_ + w["weight"])
    weighed = weighed.withColumn("total", total(F.col("words")))
    before = lambda i: total(F.slice("words", 1, i))
    keys = F.filter("words", lambda w, i: before(i) <= (1 - least) * F.col("total") + SAME)
    weighed = stage_table(weighed.withColumn("keys", F.transform(keys, lambda w: w["word"])), "name-weights")

    side = lambda own, name: weighed.filter(F.col("own") == own).select(
        "numbers", F.explode("keys").alias("key"), F.struct("name", "words", "total", "keys").alias(name))
    pairs = side(True, "a").join(side(False, "b"), ["numbers", "key"])
    # A pair that meets by several words is compared at the first of them only.
    pairs = pairs.filter(F.col("key") == F.get(F.array_intersect("a.keys", "b.keys"), F.lit(0)))
    shared = total(F.array_intersect("a.words", "b.words"))
    scored = pairs.select(F.col("a.name").alias("name"), F.col("b.name").alias("match"),
                          (shared / (F.col("a.total") + F.col("b.total") - shared)).alias("similarity"))
    scored = stage_table(scored.filter(F.col("similarity") >= least - SAME), "name-pairs")
    best = scored.groupBy("name").agg(F.max("similarity").alias("best"))
    matches = scored.join(best, "name").filter(F.col("similarity") >= F.col("best") - SAME).drop("best")
    return names.select("name").join(matches, "name", "left")


def link_price_names(cleaned: DataFrame) -> DataFrame:
    """Each medicine name of the price list with the most similar product names of the product lists."""
    linked = link_names(_distinct_names(cleaned, {"prices": "ilac_adi"}),
                        _distinct_names(cleaned, {d: title for d, (_, title, _) in PRODUCT_LISTS.items()}))
    return linked.select(F.col("name").alias("price_name"), F.col("match").alias("product_name"), "similarity")
