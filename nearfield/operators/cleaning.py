"""Raw listing lines to typed listing records.

A listing line is read by position.  Eight fields carry the listing record
used for pricing: price, year and odometer are numbers; condition,
cylinders, fuel, title status and transmission are words coded by an
exact-match vocabulary.  A line is rejected when it is too short, when a
number does not parse, when a word has no code, or when the price is outside
the open interval (1000, 200000).

Every step is a projection or a filter, so cleaning is a single narrow
stage with no shuffle.  Only a field with very many accepted words is coded
by a join.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearfield.functions.text import parse_finite_double
from nearfield.sources.feed import scan_delimited

# Zero-based positions of the listing record fields in a raw feed line.
FIELD_POSITIONS = {
    "price": 5,
    "year": 6,
    "condition": 9,
    "cylinders": 10,
    "fuel": 11,
    "odometer": 12,
    "title_status": 13,
    "transmission": 14,
}
MIN_FIELDS = 15

NUMERIC_FIELDS = ("price", "year", "odometer")
CATEGORY_FIELDS = ("condition", "cylinders", "fuel", "title_status", "transmission")

# Price outlier rule: both bounds excluded.
PRICE_FLOOR = 1000.0
PRICE_CEILING = 200000.0

# Order of the checks that name a rejected line's reason.
REJECT_ORDER = ("short", "price", "year", "odometer", "condition", "cylinders",
                "fuel", "title_status", "transmission", "price_range")

# Output columns of a clean listing record.
LISTING_COLUMNS = ("id", "price", "year", "condition", "cylinders", "fuel",
                   "odometer", "title", "transmission")

# A field with more words than this gets its codes by a join.
MAX_MAPPED_WORDS = 1000


@dataclass(frozen=True)
class Vocabulary:
    """Accepted category words and their ordinal codes, per field.

    ``tables`` holds the fields with too many words for ``codes``: their
    ``(value, code)`` rows, each value once, and their largest code.
    """

    codes: dict[str, dict[str, int]]
    tables: dict[str, tuple[DataFrame, int]] = field(default_factory=dict)

    def encode(self, df: DataFrame, fields: dict[str, str] | None = None) -> DataFrame:
        """``df`` with words replaced by their codes, null when absent.

        ``fields`` names the field of each column to code; by default the
        category fields, in columns of their own names.
        """
        fields = fields or {f: f for f in CATEGORY_FIELDS}
        columns = df.columns
        coded = df.withColumns({c: self._code_of(f, F.col(c)) for c, f in fields.items() if f not in self.tables})
        for c, f in fields.items():
            if f in self.tables:
                words = self.tables[f][0].select(F.col("value").alias(c), F.col("code").cast("int").alias("__code"))
                coded = coded.join(words, c, "left").withColumn(c, F.col("__code")).drop("__code")
        return coded.select(columns)

    def _code_of(self, field: str, value: Column) -> Column:
        words = self.codes.get(field, {})
        if not words:
            return F.lit(None).cast("int")
        pairs = []
        for word, code in sorted(words.items(), key=lambda kv: kv[1]):
            pairs += [F.lit(word), F.lit(code)]
        return F.try_element_at(F.create_map(*pairs), value).cast("int")

    def max_code(self, field: str) -> int:
        return self.tables[field][1] if field in self.tables else max(self.codes[field].values())


def load_vocabulary(codes: DataFrame, max_words: int = MAX_MAPPED_WORDS) -> Vocabulary:
    """Read a ``(field, value, code)`` vocabulary table into a :class:`Vocabulary`.

    Fields with at most ``max_words`` words are brought to the driver, the
    others stay tables.  Repeated rows are copies.
    """
    distinct = codes.select("field", "value", "code").distinct()
    rows = distinct.limit(max_words + 1).collect()
    tables = {}
    if len(rows) > max_words:
        category = distinct.filter(F.col("field").isin(*CATEGORY_FIELDS))
        large = category.groupBy("field").agg(F.count(F.lit(1)).alias("n"), F.max("code").alias("top")).filter(F.col("n") > max_words)
        tables = {r["field"]: (category.filter(F.col("field") == r["field"]).groupBy("value").agg(F.max("code").alias("code")),
                               int(r["top"])) for r in large.collect()}
        rows = category.filter(~F.col("field").isin(*tables)).collect()
    out: dict[str, dict[str, int]] = {}
    for r in rows:
        out.setdefault(r["field"], {})[r["value"]] = int(r["code"])
    return Vocabulary(out, tables)


def project_positions(split: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Keep the eight listing fields by position from lines with >= 15 fields."""
    cols = [F.get(F.col("fields"), pos).alias(name) for name, pos in FIELD_POSITIONS.items()]
    return split.filter(F.col("n_fields") >= MIN_FIELDS).select(*keep, *cols)


def parse_numeric(projected: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Price, year and odometer as finite doubles, null where they do not parse."""
    return projected.select(*keep, *[parse_finite_double(F.col(c)).alias(c) for c in NUMERIC_FIELDS])


def encode_ordinal(projected: DataFrame, vocab: Vocabulary,
                   keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """The five category fields replaced by their exact-match codes (null if none)."""
    return vocab.encode(projected.select(*keep, *CATEGORY_FIELDS))


def typed_fields(projected: DataFrame, vocab: Vocabulary, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Parsed numbers and category codes of every projected line, in one projection."""
    return vocab.encode(projected.select(
        *keep, *[parse_finite_double(F.col(c)).alias(c) if c in NUMERIC_FIELDS else c for c in FIELD_POSITIONS]))


def drop_invalid(typed: DataFrame) -> DataFrame:
    """Rows whose eight listing values are all present; no range rule."""
    return typed.dropna(subset=list(FIELD_POSITIONS))


def price_in_range(price: Column, floor: float = PRICE_FLOOR, ceiling: float = PRICE_CEILING) -> Column:
    """``floor < price < ceiling``; null and NaN prices fail."""
    return F.coalesce((price > F.lit(floor)) & (price < F.lit(ceiling)) & ~F.isnan(price), F.lit(False))


def filter_outliers(df: DataFrame, col: str = "price", floor: float = PRICE_FLOOR,
                    ceiling: float = PRICE_CEILING) -> DataFrame:
    """Keep rows with ``floor < col < ceiling``."""
    return df.filter(price_in_range(F.col(col), floor, ceiling))


def as_listing(typed: DataFrame, id_col: str = "line_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename typed fields to the clean listing record layout."""
    return typed.select(
        F.col(id_col).cast("long").alias("id"), *keep,
        "price", "year", "condition", "cylinders", "fuel", "odometer",
        F.col("title_status").alias("title"), "transmission")


def clean_listings(lines: DataFrame, vocab: Vocabulary, quoted: bool = True,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw feed lines to clean listing records (``LISTING_COLUMNS`` plus ``keep``).

    ``lines`` needs ``line_id`` and ``line``; columns in ``keep`` (such as
    ``feed``) are carried through.
    """
    carried = ("line_id", *keep)
    split = scan_delimited(lines, quoted=quoted, keep=carried)
    typed = typed_fields(project_positions(split, keep=carried), vocab, keep=carried)
    return as_listing(filter_outliers(drop_invalid(typed)), keep=keep)


def reject_reason(n_fields: Column, price: Column, year: Column, odometer: Column,
                  codes: dict[str, Column]) -> Column:
    """First failing check of a line, or null for a clean line."""
    expr = F.when(n_fields < MIN_FIELDS, F.lit("short"))
    for name, value in (("price", price), ("year", year), ("odometer", odometer)):
        expr = expr.when(value.isNull(), F.lit(name))
    for name in CATEGORY_FIELDS:
        expr = expr.when(codes[name].isNull(), F.lit(name))
    return expr.when(~price_in_range(price), F.lit("price_range"))


def triage_lines(lines: DataFrame, vocab: Vocabulary, quoted: bool = True,
                 keep: tuple[str, ...] = (), with_ref: bool = False) -> DataFrame:
    """Every line with its typed values and ``reason`` (null when clean).

    Lines too short to hold the record get null values and reason
    ``short``.  This single projection feeds both the clean table and the
    quarantine, so every line lands in exactly one of them.  ``with_ref``
    adds ``listing_ref``: field 0 when it is all ASCII digits, else null;
    reposts of one listing share it.
    """
    carried = ("line_id", *keep)
    split = scan_delimited(lines, quoted=quoted, keep=carried)
    long_enough = F.col("n_fields") >= MIN_FIELDS
    raw = {name: F.when(long_enough, F.get(F.col("fields"), pos)) for name, pos in FIELD_POSITIONS.items()}
    parsed = {c: parse_finite_double(raw[c]) for c in NUMERIC_FIELDS}
    refs = [listing_ref(F.col("fields"), long_enough).alias("listing_ref")] if with_ref else []
    typed = vocab.encode(split.select(*carried, "n_fields", *[parsed.get(c, raw[c]).alias(c) for c in FIELD_POSITIONS], *refs))
    reason = reject_reason(F.col("n_fields"), *[F.col(c) for c in NUMERIC_FIELDS], {c: F.col(c) for c in CATEGORY_FIELDS})
    return typed.select(*carried, *FIELD_POSITIONS, reason.alias("reason"), *(["listing_ref"] if with_ref else []))


def listing_ref(fields: Column, long_enough: Column) -> Column:
    """Field 0 of a long-enough line when it is a non-empty run of ASCII digits."""
    first = F.get(fields, 0)
    return F.when(long_enough & (F.length(first) > 0) & (F.translate(first, "0123456789", "") == ""), first)
