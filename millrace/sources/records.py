"""Loaders for delimited, JSON and LIBSVM text records.

Every loader returns a ``Loaded``: typed rows plus the input lines it rejected,
with their ids, so bad input is kept for inspection instead of failing the job or
vanishing. All checks are Column expressions evaluated inside the JVM.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.numbers import DECIMAL, SIGNED_INT, finite_double, whole
from millrace.functions.text import strip_blanks
from millrace.session import run_folder
from millrace.sources.tables import Loaded

# Characters U+0000..U+0020, the set Java's String.trim removes.
_CONTROL_OR_SPACE = r"[\x00-\x20]"


def load_person_records(lines: DataFrame, id_col: str = "rec_id", line_col: str = "line") -> Loaded:
    """``name, age`` lines to ``rec_id, name string, age int``.

    A line is cut at every comma; it loads when a second field exists and, with
    surrounding characters up to U+0020 removed, is a signed decimal integer that
    fits 32 bits. The name is the first field exactly as written; further fields
    are ignored.
    """
    fields = F.split(F.col(line_col), ",", -1)
    age_text = strip_blanks(F.get(fields, 1), _CONTROL_OR_SPACE)
    age = F.when(age_text.rlike(whole(SIGNED_INT)), age_text.try_cast("int"))
    parsed = lines.select(
        F.col(id_col),
        F.col(line_col),
        F.get(fields, 0).alias("name"),
        age.alias("age"),
    ).withColumn("accepted", F.col("age").isNotNull())
    return Loaded(parsed, (id_col, "name", "age"), (id_col, line_col))


def load_person_json(docs: DataFrame, id_col: str = "rec_id", doc_col: str = "doc") -> Loaded:
    """JSON-lines people to ``rec_id, name string, age bigint``.

    A doc loads when it is exactly one valid JSON object (strict syntax: no single
    quotes, unquoted keys, NaN or trailing text). ``name`` is kept only when it is a
    JSON string and ``age`` only when it is an integer literal within 64 bits;
    other values become null. Of a repeated member name the last value counts.
    Parsing uses Spark's VARIANT reader.
    """
    docs.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    doc = F.col(doc_col)
    v = F.try_parse_json(doc)
    # try_parse_json reads the first value and ignores what follows. Text after it may
    # close one kind of bracket around the doc, but not both kinds.
    single = (F.json_array_length(F.concat(F.lit("["), doc, F.lit("]"))) == 1) & F.try_parse_json(
        F.concat(F.lit('{"doc":'), doc, F.lit("}"))).isNotNull()
    is_object = F.schema_of_variant(v).startswith("OBJECT<")
    name_v = F.try_variant_get(v, "$.name", "variant")
    age_v = F.try_variant_get(v, "$.age", "variant")
    name = F.when(F.schema_of_variant(name_v) == "STRING", F.try_variant_get(name_v, "$", "string"))
    age = F.when(F.schema_of_variant(age_v) == "BIGINT", F.try_variant_get(age_v, "$", "bigint"))
    accepted = F.coalesce(v.isNotNull() & is_object & single & strip_blanks(doc).endswith("}"), F.lit(False))
    parsed = docs.select(
        F.col(id_col), doc, name.alias("name"), age.alias("age"), accepted.alias("accepted")
    )
    return Loaded(parsed, (id_col, "name", "age"), (id_col, doc_col))


def load_ratings(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> Loaded:
    """Tab-separated ``user item rating [timestamp ...]`` to typed ratings.

    User and item are decimal integers within 32 bits (an optional leading minus,
    nothing else); the rating, ignoring surrounding white space, is a finite
    decimal number. Further fields are ignored.
    """
    return _typed_ratings(lines, F.split(F.col(line_col), "\t", -1), id_col, line_col)


def load_rating_feeds(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> Loaded:
    """Tab- and comma-separated ratings in one table, with ``rated_at``.

    A line with a tab is cut at every tab, any other at every comma. The first three
    fields follow the rules of ``load_ratings``. ``rated_at`` is the fourth field if it
    is a whole number within 64 bits, white space around it ignored, else null.
    """
    line = F.col(line_col)
    fields = F.when(line.contains("\t"), F.split(line, "\t", -1)).otherwise(F.split(line, ",", -1))
    stamp = strip_blanks(F.get(fields, 3))
    rated_at = F.when(stamp.rlike(whole(SIGNED_INT)), stamp.try_cast("bigint"))
    return _typed_ratings(lines, fields, id_col, line_col, rated_at=rated_at)


def _typed_ratings(lines: DataFrame, fields: Column, id_col: str, line_col: str, **more: Column) -> Loaded:
    user_t, item_t = F.get(fields, 0), F.get(fields, 1)
    int_pat = whole(r"-?[0-9]+")
    user = F.when(user_t.rlike(int_pat), user_t.try_cast("int"))
    item = F.when(item_t.rlike(int_pat), item_t.try_cast("int"))
    rating = finite_double(strip_blanks(F.get(fields, 2)))
    parsed = lines.select(
        F.col(id_col),
        F.col(line_col),
        user.alias("user"),
        item.alias("item"),
        rating.alias("rating"),
        *[c.alias(name) for name, c in more.items()],
    ).withColumn(
        "accepted",
        F.coalesce(
            (F.size(fields) >= 3) & F.col("user").isNotNull() & F.col("item").isNotNull() & F.col("rating").isNotNull(),
            F.lit(False),
        ),
    )
    return Loaded(parsed, (id_col, "user", "item", "rating", *more), (id_col, line_col))


def load_delimited(lines: DataFrame, separator: str, schema: str, id_col: str, line_col: str = "line") -> Loaded:
    """Delimited text to the columns of ``schema``, whose types are string, int and double.

    A line is cut at every ``separator``; field k fills column k and further fields are
    ignored. Strings stay as written. Numbers may have characters up to U+0020 around
    them; an int has an optional sign and fits 32 bits, a double is a finite decimal
    number. Lines with too few fields or an unfit number are rejected, as are null lines.
    """
    columns = StructType.fromDDL(schema).fields
    fields = F.split(F.col(line_col), re.escape(separator), -1)

    def typed(at: int, kind: str) -> Column:
        text = F.get(fields, at)
        if kind == "string":
            return text
        number = strip_blanks(text, _CONTROL_OR_SPACE)
        return finite_double(number) if kind == "double" else F.when(number.rlike(whole(SIGNED_INT)), number.try_cast(kind))

    parsed = lines.select(id_col, line_col, *[typed(i, c.dataType.simpleString()).alias(c.name) for i, c in enumerate(columns)])
    accepted = reduce(Column.__and__, [F.col(c.name).isNotNull() for c in columns])
    return Loaded(parsed.withColumn("accepted", accepted), (id_col, *[c.name for c in columns]), (id_col, line_col))


def load_labeled_points(lines: DataFrame, n_features: int, id_col: str, line_col: str = "line",
                        label_sep: str = ",", feature_sep: str = " ") -> Loaded:
    """Labeled text points to ``label double, features array<double>``.

    The default layout is ``label,x1 x2 ... xn``; ``label_sep`` and ``feature_sep``
    give the others (``label,x1,x2,...`` and ``label x1 x2 ...``). A line loads
    when it is a finite decimal label, the label separator, and exactly
    ``n_features`` decimal numbers joined by single feature separators.
    """
    ls, fs = re.escape(label_sep), re.escape(feature_sep)
    pattern = whole(rf"{DECIMAL}{ls}{DECIMAL}(?:{fs}{DECIMAL}){{{n_features - 1}}}")
    parts = F.split(F.col(line_col), ls, 2)
    label = finite_double(F.get(parts, 0))
    features = F.split(F.get(parts, 1), fs, -1).cast("array<double>")
    ok = F.col(line_col).rlike(pattern)
    parsed = lines.select(
        F.col(id_col),
        F.col(line_col),
        F.when(ok, label).alias("label"),
        F.when(ok, features).alias("features"),
    ).withColumn(
        "accepted",
        F.coalesce(
            ok & F.col("label").isNotNull()
            & ~F.array_contains("features", F.lit(float("inf")))
            & ~F.array_contains("features", F.lit(float("-inf"))),
            F.lit(False),
        ),
    )
    return Loaded(parsed, (id_col, "label", "features"), (id_col, line_col))


def load_class_points(lines: DataFrame, id_col: str = "point_id", line_col: str = "line") -> Loaded:
    """``label,x1 x2 x3`` three-feature class points."""
    return load_labeled_points(lines, 3, id_col, line_col)


def load_cluster_points(lines: DataFrame, id_col: str = "point_id", line_col: str = "line") -> Loaded:
    """Class-point lines with the label dropped: ``point_id, features``."""
    loaded = load_labeled_points(lines, 3, id_col, line_col)
    return Loaded(loaded.parsed, (id_col, "features"), (id_col, line_col))


def load_reg_points(lines: DataFrame, id_col: str = "point_id", line_col: str = "line") -> Loaded:
    """``y,x1 ... x8`` regression points."""
    return load_labeled_points(lines, 8, id_col, line_col)


# A LIBSVM line once trimmed: a label, then index:value pairs with 1-based indices.
_LIBSVM_LINE = whole(rf"{DECIMAL}(?:\s+0*[1-9][0-9]*:{DECIMAL})*")


def _libsvm_pairs(lines: DataFrame, id_col: str, line_col: str) -> DataFrame:
    """``label``, ``_keys`` and ``_vals`` of each LIBSVM line that is not empty or a comment,
    and whether it is well-formed.

    A line is checked with one regular expression, then indices and values are pulled
    out with ``regexp_extract_all``.
    """
    text = strip_blanks(F.col(line_col))
    return lines.select(
        F.col(id_col), F.col(line_col), text.alias("_t"),
    ).where(~((F.col("_t") == "") | F.col("_t").startswith("#"))).select(
        id_col, line_col,
        F.col("_t").rlike(_LIBSVM_LINE).alias("_ok"),
        finite_double(F.regexp_extract(F.col("_t"), r"^(\S+)", 1)).alias("label"),
        F.regexp_extract_all(F.col("_t"), F.lit(r"\s([0-9]+):"), 1).try_cast("array<int>").alias("_keys"),
        F.regexp_extract_all(F.col("_t"), F.lit(r":(\S+)"), 1).try_cast("array<double>").alias("_vals"),
    ).select(
        id_col, line_col, "label", "_keys", "_vals",
        F.coalesce(
            F.col("_ok") & F.col("label").isNotNull()
            # Indices beyond 32 bits cast to null; huge exponents cast to infinity.
            & (F.size(F.array_compact("_keys")) == F.size("_keys"))
            & (F.size(F.array_compact("_vals")) == F.size("_vals"))
            & ~F.array_contains("_vals", F.lit(float("inf")))
            & ~F.array_contains("_vals", F.lit(float("-inf"))),
            F.lit(False),
        ).alias("accepted"),
    )


def load_sparse_libsvm(lines: DataFrame, id_col: str = "sample_id", line_col: str = "line") -> Loaded:
    """LIBSVM lines to ``label, indices array<int>, values array<double>`` as written.

    Lines load as in ``load_libsvm``, but one that repeats an index is rejected. Rows are
    as long as their lines, however large the indices are.
    """
    pairs = _libsvm_pairs(lines, id_col, line_col)
    unique = F.size(F.array_distinct("_keys")) == F.size("_keys")
    parsed = pairs.select(
        id_col, line_col, "label", F.col("_keys").alias("indices"), F.col("_vals").alias("values"),
        (F.col("accepted") & F.coalesce(unique, F.lit(False))).alias("accepted"))
    return Loaded(parsed, (id_col, "label", "indices", "values"), (id_col, line_col))


def load_libsvm(lines: DataFrame, id_col: str = "sample_id", line_col: str = "line",
                num_features: int | None = None) -> Loaded:
    """LIBSVM ``label idx:value ...`` lines to a dense ``features`` array.

    Lines are stripped of surrounding white space; empty and ``#`` lines are
    skipped (neither loaded nor rejected). Indices are 1-based; the dense length is
    ``num_features`` or, when not given, the largest index in the table, found with
    one aggregation. Absent indices hold 0.0; a repeated index keeps its last value.

    Indices and values are written, last ones first; the largest index and the dense
    arrays come from that table.
    """
    pairs = _libsvm_pairs(lines, id_col, line_col)
    staged = pairs.withColumns({"_keys": F.reverse("_keys"), "_vals": F.reverse("_vals")})
    path = run_folder(lines.sparkSession, "libsvm")
    staged.write.parquet(path)
    stored = lines.sparkSession.read.parquet(path)
    if num_features is None:
        num_features = stored.where("accepted").select(F.max(F.array_max("_keys"))).first()[0] or 0
    d = num_features
    dense = F.transform(
        F.sequence(F.lit(1), F.lit(d)), lambda i: F.coalesce(F.get("_vals", F.array_position("_keys", i).cast("int") - 1), F.lit(0.0)),
    ) if d else F.array().cast("array<double>")
    parsed = stored.select(
        id_col, line_col, "label",
        F.when(F.col("accepted"), dense).alias("features"),
        (F.col("accepted") & F.coalesce(F.array_max("_keys") <= F.lit(d), F.lit(True))).alias("accepted"),
    )
    return Loaded(parsed, (id_col, "label", "features"), (id_col, line_col))
