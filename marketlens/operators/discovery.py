"""Key, dependency and constraint discovery over a catalog of tables.

Checks that compare many column pairs read every column once: links between
tables follow from one index of all values and the columns that hold them, and
dependencies are refuted on hashes of few values before any is tested in full.
min/max/count replace distinct counts where "exactly one value" is all that
is asked. Findings are DataFrames; the schema document is their union.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.expr import FLOATING_TYPES, INTEGRAL_TYPES, is_numeric_type, percent_of, type_name
from marketlens.operators.quality import catalog_profile, union_all

INT_RANGES = (
    ("int8", -(2**7), 2**7 - 1),
    ("int16", -(2**15), 2**15 - 1),
    ("int32", -(2**31), 2**31 - 1),
    ("int64", -(2**63), 2**63 - 1),
)
UINT_RANGES = (("uint8", 2**8 - 1), ("uint16", 2**16 - 1), ("uint32", 2**32 - 1), ("uint64", 2**64 - 1))
# Rows of a table, about, on which dependencies are refuted before the others are tested in full.
REFUTATION_ROWS = 200_000
CHECK_NAME_PARTS = ("price", "value", "amount", "freight", "qty", "quantity", "count")


def _empty(spark, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def _spark(catalog: dict[str, DataFrame]):
    return next(iter(catalog.values())).sparkSession


def _ratio() -> Column:
    return F.try_divide(F.col("distinct_count").cast("double"), F.col("table_rows").cast("double"))


def repetitive_columns(catalog: dict[str, DataFrame], ratio: float = 0.1, top: int = 5) -> DataFrame:
    """Columns whose distinct/rows ratio is below ``ratio``, with their ``top`` most frequent values."""
    profile = catalog_profile(catalog).withColumn("distinct_ratio", _ratio())
    chosen = profile.filter(F.col("distinct_ratio") < ratio).select("table_name", "column_name", "distinct_ratio")
    wanted = {(r.table_name, r.column_name): r.distinct_ratio for r in chosen.collect()}
    parts = []
    for name, df in catalog.items():
        cols = [c for c in df.columns if (name, c) in wanted]
        if not cols:
            continue
        stacked = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
        parts.append(df.select(F.lit(name).alias("table_name"), F.inline(stacked)).filter(F.col("value").isNotNull()))
    if not parts:
        return _empty(_spark(catalog), "table_name string, column_name string, distinct_ratio double, top_values array<string>")
    counts = union_all(parts).groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # Spark keeps the first rows of each column in every task before it brings them together.
    order = Window.partitionBy("table_name", "column_name").orderBy(F.desc("n"), "value")
    topped = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    lists = topped.groupBy("table_name", "column_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "value"))), lambda s: s["value"]).alias("top_values")
    )
    return chosen.join(lists, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", "distinct_ratio", F.coalesce("top_values", F.array().cast("array<string>")).alias("top_values")
    )


def _unrefuted_pairs(df: DataFrame, rows: int) -> dict[str, list[str]]:
    """For each column the later columns that it may determine, as far as a bounded part of its values can tell.

    A value with two different hashes of another column, or with that column always null, is proof that there is no dependency. Only
    values that fall into the chosen part by their own hash are looked at, with hashes in place of the other columns.
    """
    cols = df.columns
    part = max(1, rows // REFUTATION_ROWS)
    hashes = df.select(*(F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias(f"h{i}") for i, c in enumerate(cols)))
    looked_at = F.array(*(F.when(F.pmod(f"h{i}", F.lit(part)) == 0, F.struct(
        F.lit(i).alias("a"), F.col(f"h{i}").alias("value"), *(F.when(F.lit(j > i), F.col(f"h{j}")).alias(f"b{j}") for j in range(1, len(cols)))))
        for i in range(len(cols) - 1)))
    later = range(1, len(cols))
    groups = hashes.select(F.inline(F.array_compact(looked_at))).groupBy("a", "value").agg(
        *(agg(f"b{j}").alias(f"{name}{j}") for j in later for name, agg in (("lo", F.min), ("hi", F.max))))
    refuted = groups.groupBy("a").agg(*(F.bool_or(F.col(f"lo{j}").isNull() | (F.col(f"lo{j}") != F.col(f"hi{j}"))).alias(f"r{j}") for j in later))
    found = {r.a: r for r in refuted.collect()}
    return {a: [cols[j] for j in range(i + 1, len(cols)) if i not in found or not found[i][f"r{j}"]] for i, a in enumerate(cols[:-1])}


def functional_dependencies(catalog: dict[str, DataFrame]) -> DataFrame:
    """Ordered pairs (A before B) where every non-null A value has exactly one distinct non-null B value."""
    parts = []
    for name, df in catalog.items():
        if len(df.columns) < 2:
            continue
        for a, dependents in _unrefuted_pairs(df, df.count()).items():
            if not dependents:
                continue
            known = df.where(F.col(a).isNotNull())
            groups = known.groupBy(F.col(a).alias("_a")).agg(
                *(agg(b).alias(f"{kind}{j}") for j, b in enumerate(dependents) for kind, agg in (("lo", F.min), ("hi", F.max))))
            # Without a single value there is nothing to refute, and no dependency either.
            holds = groups.agg(*(F.coalesce(F.bool_and(F.coalesce(F.col(f"lo{j}") == F.col(f"hi{j}"), F.lit(False))), F.lit(False)).alias(f"ok{j}")
                for j in range(len(dependents))))
            pairs = F.array(*(F.struct(F.lit(b).alias("dependent"), F.col(f"ok{j}").alias("ok")) for j, b in enumerate(dependents)))
            parts.append(holds.select(F.lit(name).alias("table_name"), F.lit(a).alias("determinant"), F.inline(pairs)).where("ok").drop("ok"))
    if not parts:
        return _empty(_spark(catalog), "table_name string, determinant string, dependent string")
    return union_all(parts)


def splittable_columns(catalog: dict[str, DataFrame], min_words: float = 1.5) -> DataFrame:
    """Text columns with a space, '-' or '_' in some value and a mean word count above ``min_words``."""
    parts = []
    for name, df in catalog.items():
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not cols:
            continue
        aggs = []
        for i, c in enumerate(cols):
            x = F.col(c)
            aggs += [
                F.bool_or(x.contains(" ") | x.contains("-") | x.contains("_")).alias(f"_s{i}"),
                F.avg(F.regexp_count(x, F.lit(r"\S+")).cast("double")).alias(f"_w{i}"),
            ]
        wide = df.agg(*aggs)
        rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"_s{i}").alias("_s"), F.col(f"_w{i}").alias("mean_words")) for i, c in enumerate(cols)]
        parts.append(wide.select(F.lit(name).alias("table_name"), F.inline(F.array(*rows))))
    out = union_all(parts)
    return out.filter(F.coalesce(F.col("_s"), F.lit(False)) & (F.col("mean_words") > min_words)).drop("_s")


def _int_type(lo: Column, hi: Column) -> Column:
    expr = None
    for name, a, b in INT_RANGES:
        cond = (lo >= F.lit(a)) & (hi <= F.lit(b))
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def _uint_type(lo: Column, hi: Column) -> Column:
    expr = None
    for name, b in UINT_RANGES:
        cond = hi.cast("decimal(20,0)") <= F.lit(str(b)).cast("decimal(20,0)")
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return F.when(lo >= 0, expr)


def type_narrowing(catalog: dict[str, DataFrame], category_ratio: float = 0.5, profile: DataFrame | None = None) -> DataFrame:
    """The narrowest type per integer, floating or string column with a value.

    Integers: the smallest signed width holding min and max, and the unsigned
    one when min >= 0. Floats: float32 when every value survives single
    precision. Strings: 'category' when distinct/rows < ``category_ratio``; a
    ``profile`` of the catalog spares counting their distinct values again.
    """
    parts, numeric = [], INTEGRAL_TYPES + FLOATING_TYPES
    if profile is not None:
        category = F.when(F.col("distinct_count") / F.col("table_rows") < category_ratio, "category")
        parts.append(profile.where(F.col("data_type") == type_name(T.StringType())).select(
            "table_name", "column_name", F.col("data_type").alias("current_type"), category.alias("suggested_type"), category.alias("signed_type"),
            F.col("non_null_count").alias("_n")))
    for name, df in catalog.items():
        fields = [f for f in df.schema.fields if isinstance(f.dataType, numeric if profile is not None else (*numeric, T.StringType))]
        if not fields:
            continue
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, f in enumerate(fields):
            c = F.col(f.name)
            aggs.append(F.count(c).alias(f"_n{i}"))
            if isinstance(f.dataType, INTEGRAL_TYPES):
                aggs += [F.min(c).cast("long").alias(f"_lo{i}"), F.max(c).cast("long").alias(f"_hi{i}")]
            elif isinstance(f.dataType, FLOATING_TYPES):
                same = c.cast("float").cast("double") == c.cast("double")
                aggs.append(F.bool_and(same).alias(f"_f{i}"))
            else:
                aggs.append(F.count_distinct(c).alias(f"_d{i}"))
        wide = df.agg(*aggs)
        rows = []
        for i, f in enumerate(fields):
            if isinstance(f.dataType, INTEGRAL_TYPES):
                lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
                signed = _int_type(lo, hi)
                suggested = F.coalesce(_uint_type(lo, hi), signed)
            elif isinstance(f.dataType, FLOATING_TYPES):
                signed = F.when(F.col(f"_f{i}"), "float32").otherwise("float64")
                suggested = signed
            else:
                signed = F.when(F.col(f"_d{i}") / F.col("_rows") < category_ratio, "category")
                suggested = signed
            rows.append(
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(type_name(f.dataType)).alias("current_type"),
                    suggested.cast("string").alias("suggested_type"),
                    signed.cast("string").alias("signed_type"),
                    F.col(f"_n{i}").alias("_n"),
                )
            )
        parts.append(wide.select(F.lit(name).alias("table_name"), F.inline(F.array(*rows))))
    return union_all(parts).filter(F.col("_n") > 0).drop("_n")


def hot_join_keys(children: dict[str, tuple[DataFrame, str]], zip_ref: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent keys of each child, and whether the zip reference holds them (any state)."""
    ref_keys = zip_ref.select(F.col("zip_code_prefix").alias("_k")).distinct().withColumn("in_reference", F.lit(True))
    parts = []
    for entity, (df, col) in children.items():
        counts = df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("zip_code_prefix")).agg(F.count(F.lit(1)).alias("rows"))
        order = [F.col("rows").desc(), F.col("zip_code_prefix").asc()]
        top = counts.orderBy(*order).limit(n)
        top = top.select(F.lit(entity).alias("entity"), F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "zip_code_prefix", "rows")
        parts.append(top)
    tops = union_all(parts)
    joined = tops.join(ref_keys, tops["zip_code_prefix"] == ref_keys["_k"], "left")
    return joined.select("entity", "rank", "zip_code_prefix", "rows", F.coalesce("in_reference", F.lit(False)).alias("in_reference"))


def _contains_any(name: Column, parts: tuple[str, ...]) -> Column:
    out = None
    for p in parts:
        c = name.contains(p)
        out = c if out is None else out | c
    return out


def column_selectivity(catalog: dict[str, DataFrame], profile: DataFrame | None = None) -> DataFrame:
    """Distinct ratio, the reasons a column is lookup-key material, and its key class."""
    p = (catalog_profile(catalog) if profile is None else profile).withColumn("distinct_ratio", _ratio())
    lname = F.lower(F.col("column_name"))
    ratio = F.col("distinct_ratio")
    has_id = lname.contains("id")
    reasons = F.filter(
        F.array(
            F.when(has_id, F.lit("id_name")),
            F.when(ratio > 0.01, F.lit("high_selectivity")),
            F.when(_contains_any(lname, ("city", "state", "zip")), F.lit("geographic")),
            F.when(_contains_any(lname, ("date", "status", "category")), F.lit("temporal_or_category")),
        ),
        lambda x: x.isNotNull(),
    )
    key_class = (
        F.when((ratio == 1) & has_id, "primary").when(ratio == 1, "unique").when(ratio > 0.1, "selective").otherwise("composite")
    )
    return p.select("table_name", "column_name", "distinct_ratio", reasons.alias("reasons"), key_class.alias("key_class"))


def candidate_keys(catalog: dict[str, DataFrame], id_part: str = "id", profile: DataFrame | None = None) -> DataFrame:
    """Unique non-null columns, and pairs of id columns whose combinations never repeat (nulls as values)."""
    singles = (
        (catalog_profile(catalog) if profile is None else profile)
        .filter((F.col("null_count") == 0) & (F.col("distinct_count") == F.col("table_rows")) & (F.col("table_rows") > 0))
        .select("table_name", F.lit("single").alias("kind"), F.col("column_name").alias("columns"))
    )
    parts = [singles]
    for name, df in catalog.items():
        ids = [c for c in df.columns if id_part in c.lower()]
        pairs = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1 :]]
        if not pairs:
            continue
        wide = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_distinct(F.struct(F.col(a), F.col(b))).alias(f"_p{k}") for k, (a, b) in enumerate(pairs)],
        )
        rows = [F.struct(F.lit(f"{a},{b}").alias("columns"), F.col(f"_p{k}").alias("_d")) for k, (a, b) in enumerate(pairs)]
        long = wide.select("_rows", F.inline(F.array(*rows)))
        parts.append(
            long.filter((F.col("_d") == F.col("_rows")) & (F.col("_rows") > 0)).select(
                F.lit(name).alias("table_name"), F.lit("pair").alias("kind"), "columns"
            )
        )
    return union_all(parts)


def _norm(name: str) -> str:
    return name.lower().replace("_", "")


def foreign_key_candidates(catalog: dict[str, DataFrame], strict: bool = False) -> list[tuple[str, str, str, str]]:
    """Ordered (child table, child column, parent table, parent column) pairs of same-typed, like-named columns."""
    cols = [(t, f.name, f.dataType) for t, df in catalog.items() for f in df.schema.fields]
    out = []
    for ct, cc, ctype in cols:
        for pt, pc, ptype in cols:
            if ct == pt or ctype != ptype or _norm(cc) != _norm(pc):
                continue
            if strict and cc == pc:
                continue
            out.append((ct, cc, pt, pc))
    return out


def _first_values(df: DataFrame, group: str, value: str, n: int) -> DataFrame:
    """Up to ``n`` smallest values per group, in order."""
    first = df.withColumn("_rank", F.row_number().over(Window.partitionBy(group).orderBy(value))).where(F.col("_rank") <= n)
    return first.groupBy(group).agg(F.transform(F.array_sort(F.collect_list(F.struct("_rank", F.col(value).alias("v")))), lambda s: s["v"]).alias("samples"))


def foreign_key_discovery(catalog: dict[str, DataFrame], samples: int = 5, strict: bool = False) -> DataFrame:
    """For like-named column pairs across tables: child values missing from the parent, inclusion, samples.

    Equal names are included unless ``strict``; the samples are the smallest missing values as text. Each column is read once: every
    value is listed with the columns that hold it, and how often each such set of columns occurs decides all pairs.
    """
    pairs = foreign_key_candidates(catalog, strict)
    schema = "child_table string, child_column string, parent_table string, parent_column string"
    if not pairs:
        return _empty(_spark(catalog), f"{schema}, missing_values bigint, is_subset boolean, samples array<string>")
    columns = sorted({pair[:2] for pair in pairs} | {pair[2:] for pair in pairs})
    number = {column: i for i, column in enumerate(columns)}
    kinds: dict[tuple[str, str], int] = {}
    stacked = []
    for table in sorted({t for t, _ in columns}):
        held = []
        for t, c in columns:
            if t == table:
                kind = catalog[t].schema[c].dataType
                # Adding 0 turns a negative zero into the zero that it equals.
                value = F.col(c) + F.lit(0).cast(kind) if isinstance(kind, FLOATING_TYPES) else F.col(c)
                like = kinds.setdefault((_norm(c), kind.simpleString()), len(kinds))
                held.append(F.struct(F.lit(like).alias("like"), value.cast("string").alias("value"), F.lit(number[t, c]).alias("column")))
        stacked.append(catalog[table].select(F.inline(F.array(*held))).where("value is not null"))
    holders = union_all(stacked).groupBy("like", "value").agg(F.array_sort(F.collect_set("column")).alias("holders"))
    sets = holders.groupBy("holders").agg(F.count(F.lit(1)).alias("n"))
    first = holders.withColumn("rank", F.row_number().over(Window.partitionBy("holders").orderBy("value"))).where(F.col("rank") <= samples)
    few = first.groupBy("holders").agg(F.collect_list("value").alias("few"))
    meta = _spark(catalog).createDataFrame([(*p, number[p[:2]], number[p[2:]]) for p in pairs], f"{schema}, _child int, _parent int")
    missing = F.array_contains("holders", F.col("_child")) & ~F.array_contains("holders", F.col("_parent"))
    # One row per set of columns that share a value, far fewer than values.
    found = meta.join(F.broadcast(sets.join(few, "holders")), missing, "left").groupBy(*meta.columns).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("missing_values"), F.slice(F.array_sort(F.flatten(F.collect_list("few"))), 1, samples).alias("samples"))
    return found.select(*meta.columns[:4], "missing_values", (F.col("missing_values") == 0).alias("is_subset"), "samples")


def referential_integrity(children: dict[str, tuple[DataFrame, str]], zip_ref: DataFrame, samples: int = 10) -> DataFrame:
    """Distinct non-null child keys absent from the zip reference (on the prefix alone), with samples."""
    parts = []
    for entity, (df, col) in children.items():
        keys = df.select(F.col(col).alias("_v")).filter(F.col("_v").isNotNull()).distinct()
        ref = zip_ref.select(F.col("zip_code_prefix").alias("_v"))
        orphan = keys.join(ref, "_v", "left_anti")
        parts.append((entity, keys, orphan))
    counts = union_all(
        [
            keys.agg(F.count(F.lit(1)).alias("child_keys")).crossJoin(orphan.agg(F.count(F.lit(1)).alias("orphan_keys"))).select(
                F.lit(entity).alias("child_table"), "child_keys", "orphan_keys"
            )
            for entity, keys, orphan in parts
        ]
    )
    orphans = union_all([orphan.select(F.lit(entity).alias("child_table"), "_v") for entity, _, orphan in parts])
    firsts = _first_values(orphans, "child_table", "_v", samples)
    out = counts.join(firsts, "child_table", "left")
    return out.select(
        "child_table",
        "child_keys",
        "orphan_keys",
        percent_of("orphan_keys", "child_keys").alias("orphan_percent"),
        F.coalesce(F.col("samples"), F.array().cast("array<int>")).alias("samples"),
    )


def infer_constraints(catalog: dict[str, DataFrame], profile: DataFrame | None = None) -> DataFrame:
    """NOT NULL and UNIQUE for id columns, and CHECK >= 0 for non-negative amount-like numeric columns."""
    if profile is None:
        named = {t: df.select(*(c for c in df.columns if "id" in c.lower())) for t, df in catalog.items()}
        profile = catalog_profile({t: df for t, df in named.items() if df.columns} or named)
    ids = profile.where(F.lower("column_name").contains("id") & (F.col("null_count") == 0))
    not_null = ids.select("table_name", "column_name", F.lit("NOT NULL").alias("constraint_type"))
    unique = ids.filter(F.col("distinct_count") == F.col("non_null_count")).select(
        "table_name", "column_name", F.lit("UNIQUE").alias("constraint_type")
    )
    parts = [not_null, unique]
    for name, df in catalog.items():
        cols = [f.name for f in df.schema.fields if is_numeric_type(f.dataType) and any(p in f.name.lower() for p in CHECK_NAME_PARTS)]
        if not cols:
            continue
        wide = df.agg(*[F.count(c).alias(f"_n{i}") for i, c in enumerate(cols)], *[F.min(c).alias(f"_m{i}") for i, c in enumerate(cols)])
        rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("_n"), (F.col(f"_m{i}") >= 0).alias("_ok")) for i, c in enumerate(cols)]
        checks = wide.select(F.inline(F.array(*rows))).filter((F.col("_n") > 0) & F.col("_ok"))
        parts.append(checks.select(F.lit(name).alias("table_name"), "column_name", F.lit("CHECK >= 0").alias("constraint_type")))
    return union_all(parts)


TABLE_KINDS = (
    ("dimension", ("customer", "seller", "product", "category")),
    ("fact", ("order", "item", "payment", "review")),
    ("reference", ("zip", "geolocation", "reference")),
)


def table_kind(table_name: str) -> str:
    lname = table_name.lower()
    for kind, parts in TABLE_KINDS:
        if any(p in lname for p in parts):
            return kind
    return "other"


def table_structure(catalog: dict[str, DataFrame], profile: DataFrame | None = None) -> DataFrame:
    """Per column: SQL type, has nulls, unique (null counted as a value), primary key; per table its kind."""
    p = catalog_profile(catalog) if profile is None else profile
    spark = _spark(catalog)
    kinds = spark.createDataFrame([(t, table_kind(t)) for t in catalog], "table_name string, table_kind string")
    unique = (F.col("distinct_count") == F.col("non_null_count")) & (F.col("null_count") <= 1)
    return p.join(F.broadcast(kinds), "table_name").select(
        "table_name",
        "column_name",
        F.col("data_type").alias("sql_type"),
        (F.col("null_count") > 0).alias("nullable"),
        unique.alias("is_unique"),
        (unique & (F.col("null_count") == 0) & F.lower(F.col("column_name")).contains("id")).alias("is_primary_key"),
        "table_kind",
    )


def fact_table_keys(catalog: dict[str, DataFrame], id_part: str = "id") -> DataFrame:
    """For each fact table, whether its first two id columns and first date column identify every row.

    The composite key a fact table is usually given is checked against the
    data rather than assumed; nulls count as values.
    """
    parts = []
    for name, df in catalog.items():
        if table_kind(name) != "fact":
            continue
        fields = df.schema.fields
        ids = [f.name for f in fields if id_part in f.name.lower()][:2]
        dates = [f.name for f in fields if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType, T.DateType))][:1]
        if len(ids) < 2 or not dates:
            continue
        cols = [*ids, *dates]
        distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).agg(
            F.count(F.lit(1)).alias("distinct_keys"), F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows")
        )
        parts.append(
            distinct.select(
                F.lit(name).alias("table_name"),
                F.lit(",".join(cols)).alias("columns"),
                "rows",
                "distinct_keys",
                (F.col("distinct_keys") == F.col("rows")).alias("holds"),
            )
        )
    if not parts:
        return _empty(_spark(catalog), "table_name string, columns string, rows bigint, distinct_keys bigint, holds boolean")
    return union_all(parts)


def date_status_pairs(catalog: dict[str, DataFrame]) -> DataFrame:
    """Per table, every (date column, status column) pair: the usual composite lookup for time-window filters."""
    rows = []
    for name, df in catalog.items():
        names = [c for c in df.columns]
        dates = [c for c in names if "date" in c.lower() or "timestamp" in c.lower()]
        statuses = [c for c in names if "status" in c.lower()]
        rows += [(name, d, st) for d in dates for st in statuses]
    return _spark(catalog).createDataFrame(rows, "table_name string, date_column string, status_column string")


def schema_findings(catalog: dict[str, DataFrame], zip_ref: DataFrame, children: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """The schema findings document in long form: one row per finding with its section and a JSON detail."""

    def section(name: str, df: DataFrame, table_col: str | None, subject: Column) -> DataFrame:
        table = F.col(table_col) if table_col else F.lit(None).cast("string")
        detail = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
        return df.select(F.lit(name).alias("section"), table.alias("table_name"), subject.alias("subject"), detail.alias("detail"))

    # Every value of every column is looked at for the profile, so the sections share one; both tables are small.
    profile = catalog_profile(catalog).checkpoint()
    zip_ref = zip_ref.select("zip_code_prefix").distinct().checkpoint()
    parts = [
        section("table_structure", table_structure(catalog, profile), "table_name", F.col("column_name")),
        section("candidate_keys", candidate_keys(catalog, profile=profile), "table_name", F.col("columns")),
        section("functional_dependencies", functional_dependencies(catalog), "table_name", F.concat_ws(" -> ", "determinant", "dependent")),
        section("foreign_keys", foreign_key_discovery(catalog), "child_table", F.concat_ws(".", "child_column", "parent_table")),
        section("constraints", infer_constraints(catalog, profile), "table_name", F.concat_ws(" ", "column_name", "constraint_type")),
        section("selectivity", column_selectivity(catalog, profile), "table_name", F.col("column_name")),
        section("type_narrowing", type_narrowing(catalog, profile=profile), "table_name", F.col("column_name")),
        section("splittable_columns", splittable_columns(catalog), "table_name", F.col("column_name")),
        section("referential_integrity", referential_integrity(children, zip_ref), None, F.col("child_table")),
        section("hot_join_keys", hot_join_keys(children, zip_ref), None, F.concat_ws(":", "entity", F.col("rank").cast("string"))),
        section("fact_keys", fact_table_keys(catalog), "table_name", F.col("columns")),
        section("date_status_pairs", date_status_pairs(catalog), "table_name", F.concat_ws("+", "date_column", "status_column")),
    ]
    return union_all(parts)


# ------------------------------------------------ reference SQL (DuckDB dialect)
# Generated from the declared schemas of the nine raw tables.


def _schemas():
    from marketlens.sources.schemas import RAW_SCHEMAS

    return RAW_SCHEMAS


def _profile():
    from marketlens.operators.quality import CATALOG_PROFILE_SQL

    return CATALOG_PROFILE_SQL


def _repetitive_sql() -> str:
    parts = []
    for t, schema in _schemas().items():
        for f in schema.fields:
            parts.append(
                f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
                f"(SELECT list(v ORDER BY n DESC, v) FROM (SELECT CAST({f.name} AS VARCHAR) AS v, COUNT(*) AS n FROM {t} "
                f"WHERE {f.name} IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 5)) AS top_values"
            )
    tops = "\nUNION ALL\n".join(parts)
    return f"""
WITH p AS ({_profile()}), t AS ({tops})
SELECT p.table_name, p.column_name, CAST(p.distinct_count AS DOUBLE) / NULLIF(p.table_rows, 0) AS distinct_ratio,
       COALESCE(t.top_values, []) AS top_values
FROM p JOIN t ON t.table_name = p.table_name AND t.column_name = p.column_name
WHERE CAST(p.distinct_count AS DOUBLE) / NULLIF(p.table_rows, 0) < 0.1
"""


REPETITIVE_COLUMNS_SQL = _repetitive_sql()


def _fd_sql() -> str:
    parts = []
    for t, schema in _schemas().items():
        names = [f.name for f in schema.fields]
        for i, a in enumerate(names):
            for b in names[i + 1 :]:
                parts.append(
                    f"SELECT '{t}' AS table_name, '{a}' AS determinant, '{b}' AS dependent, "
                    f"(SELECT BOOL_AND(n > 0 AND lo = hi) FROM (SELECT COUNT({b}) AS n, MIN({b}) AS lo, MAX({b}) AS hi "
                    f"FROM {t} WHERE {a} IS NOT NULL GROUP BY {a})) AS ok"
                )
    return "SELECT table_name, determinant, dependent FROM (" + "\nUNION ALL\n".join(parts) + ") WHERE ok"


FUNCTIONAL_DEPENDENCIES_SQL = _fd_sql()


def _splittable_sql() -> str:
    parts = []
    for t, schema in _schemas().items():
        for f in schema.fields:
            if isinstance(f.dataType, T.StringType):
                c = f.name
                parts.append(
                    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
                    f"BOOL_OR(contains({c}, ' ') OR contains({c}, '-') OR contains({c}, '_')) AS s, "
                    f"AVG(CAST(len(regexp_extract_all({c}, '\\S+')) AS DOUBLE)) AS mean_words FROM {t}"
                )
    return "SELECT table_name, column_name, mean_words FROM (" + "\nUNION ALL\n".join(parts) + ") WHERE COALESCE(s, FALSE) AND mean_words > 1.5"


SPLITTABLE_COLUMNS_SQL = _splittable_sql()


def _narrowing_sql() -> str:
    parts = []
    signed_case = " ".join(f"WHEN lo >= {a} AND hi <= {b} THEN '{n}'" for n, a, b in INT_RANGES)
    unsigned_case = " ".join(f"WHEN hi <= {b} THEN '{n}'" for n, b in UINT_RANGES)
    for t, schema in _schemas().items():
        for f in schema.fields:
            c = f.name
            cur = type_name(f.dataType)
            if isinstance(f.dataType, INTEGRAL_TYPES):
                parts.append(
                    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{cur}' AS current_type, "
                    f"CASE WHEN lo >= 0 THEN CASE {unsigned_case} END ELSE CASE {signed_case} END END AS suggested_type, "
                    f"CASE {signed_case} END AS signed_type, n "
                    f"FROM (SELECT MIN({c}) AS lo, MAX({c}) AS hi, COUNT({c}) AS n FROM {t})"
                )
            elif isinstance(f.dataType, FLOATING_TYPES):
                parts.append(
                    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{cur}' AS current_type, "
                    f"CASE WHEN ok THEN 'float32' ELSE 'float64' END AS suggested_type, "
                    f"CASE WHEN ok THEN 'float32' ELSE 'float64' END AS signed_type, n "
                    f"FROM (SELECT BOOL_AND(CAST(CAST({c} AS FLOAT) AS DOUBLE) = {c}) AS ok, COUNT({c}) AS n FROM {t})"
                )
            elif isinstance(f.dataType, T.StringType):
                parts.append(
                    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{cur}' AS current_type, "
                    f"CASE WHEN d * 1.0 / r < 0.5 THEN 'category' END AS suggested_type, "
                    f"CASE WHEN d * 1.0 / r < 0.5 THEN 'category' END AS signed_type, n "
                    f"FROM (SELECT COUNT(DISTINCT {c}) AS d, COUNT(*) AS r, COUNT({c}) AS n FROM {t})"
                )
    return "SELECT table_name, column_name, current_type, suggested_type, signed_type FROM (" + "\nUNION ALL\n".join(parts) + ") WHERE n > 0"


TYPE_NARROWING_SQL = _narrowing_sql()

COLUMN_SELECTIVITY_SQL = f"""
WITH p AS ({_profile()}),
r AS (SELECT *, CAST(distinct_count AS DOUBLE) / NULLIF(table_rows, 0) AS distinct_ratio, lower(column_name) AS ln FROM p)
SELECT table_name, column_name, distinct_ratio,
       list_filter([CASE WHEN contains(ln, 'id') THEN 'id_name' END,
                    CASE WHEN distinct_ratio > 0.01 THEN 'high_selectivity' END,
                    CASE WHEN contains(ln, 'city') OR contains(ln, 'state') OR contains(ln, 'zip') THEN 'geographic' END,
                    CASE WHEN contains(ln, 'date') OR contains(ln, 'status') OR contains(ln, 'category') THEN 'temporal_or_category' END],
                   lambda x: x IS NOT NULL) AS reasons,
       CASE WHEN distinct_ratio = 1 AND contains(ln, 'id') THEN 'primary' WHEN distinct_ratio = 1 THEN 'unique'
            WHEN distinct_ratio > 0.1 THEN 'selective' ELSE 'composite' END AS key_class
FROM r
"""


def _candidate_sql() -> str:
    parts = [
        f"SELECT table_name, 'single' AS kind, column_name AS columns FROM ({_profile()}) "
        "WHERE null_count = 0 AND distinct_count = table_rows AND table_rows > 0"
    ]
    for t, schema in _schemas().items():
        ids = [f.name for f in schema.fields if "id" in f.name.lower()]
        for i, a in enumerate(ids):
            for b in ids[i + 1 :]:
                parts.append(
                    f"SELECT '{t}', 'pair', '{a},{b}' WHERE (SELECT COUNT(*) FROM (SELECT DISTINCT {a}, {b} FROM {t})) "
                    f"= (SELECT COUNT(*) FROM {t}) AND (SELECT COUNT(*) FROM {t}) > 0"
                )
    return "\nUNION ALL\n".join(parts)


CANDIDATE_KEYS_SQL = _candidate_sql()


def _fk_sql() -> str:
    cols = [(t, f.name, f.dataType) for t, s in _schemas().items() for f in s.fields]
    parts = []
    for ct, cc, ctype in cols:
        for pt, pc, ptype in cols:
            if ct == pt or ctype != ptype or _norm(cc) != _norm(pc):
                continue
            m = f"(SELECT DISTINCT CAST({cc} AS VARCHAR) AS v FROM {ct} WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL))"
            parts.append(
                f"SELECT '{ct}' AS child_table, '{cc}' AS child_column, '{pt}' AS parent_table, '{pc}' AS parent_column, "
                f"(SELECT COUNT(*) FROM {m}) AS missing_values, (SELECT COUNT(*) FROM {m}) = 0 AS is_subset, "
                f"COALESCE((SELECT list(v ORDER BY v) FROM (SELECT v FROM {m} ORDER BY v LIMIT 5)), []) AS samples"
            )
    return "\nUNION ALL\n".join(parts)


FOREIGN_KEY_DISCOVERY_SQL = _fk_sql()


def _ri_sql() -> str:
    from marketlens.operators.geo import ZIP_REFERENCE_SQL

    parts = []
    for entity, t, c in (("customers", "shop_customers", "customer_zip_code_prefix"), ("sellers", "shop_sellers", "seller_zip_code_prefix")):
        keys = f"(SELECT DISTINCT {c} AS v FROM {t} WHERE {c} IS NOT NULL)"
        orphan = f"(SELECT v FROM {keys} WHERE v NOT IN (SELECT zip_code_prefix FROM r))"
        parts.append(
            f"SELECT '{entity}' AS child_table, (SELECT COUNT(*) FROM {keys}) AS child_keys, (SELECT COUNT(*) FROM {orphan}) AS orphan_keys, "
            f"COALESCE((SELECT list(v ORDER BY v) FROM (SELECT v FROM {orphan} ORDER BY v LIMIT 10)), []) AS samples"
        )
    body = "\nUNION ALL\n".join(parts)
    return f"""
WITH r AS ({ZIP_REFERENCE_SQL}), c AS ({body})
SELECT child_table, child_keys, orphan_keys,
       CASE WHEN child_keys = 0 THEN NULL ELSE ROUND(CAST(orphan_keys AS DECIMAL(38,10)) * 100 / child_keys, 2)::DOUBLE END AS orphan_percent,
       samples
FROM c
"""


REFERENTIAL_INTEGRITY_SQL = _ri_sql()


def _constraints_sql() -> str:
    parts = [
        f"SELECT table_name, column_name, 'NOT NULL' AS constraint_type FROM ({_profile()}) WHERE contains(lower(column_name), 'id') AND null_count = 0",
        f"SELECT table_name, column_name, 'UNIQUE' FROM ({_profile()}) "
        "WHERE contains(lower(column_name), 'id') AND null_count = 0 AND distinct_count = non_null_count",
    ]
    for t, schema in _schemas().items():
        for f in schema.fields:
            if is_numeric_type(f.dataType) and any(p in f.name.lower() for p in CHECK_NAME_PARTS):
                parts.append(
                    f"SELECT '{t}', '{f.name}', 'CHECK >= 0' WHERE (SELECT COUNT({f.name}) FROM {t}) > 0 "
                    f"AND (SELECT MIN({f.name}) FROM {t}) >= 0"
                )
    return "\nUNION ALL\n".join(parts)


INFER_CONSTRAINTS_SQL = _constraints_sql()


def _structure_sql() -> str:
    kinds = ", ".join(f"('{t}', '{table_kind(t)}')" for t in _schemas())
    return f"""
WITH p AS ({_profile()}), k AS (SELECT * FROM (VALUES {kinds}) AS k(table_name, table_kind))
SELECT p.table_name, column_name, data_type AS sql_type, null_count > 0 AS nullable,
       distinct_count = non_null_count AND null_count <= 1 AS is_unique,
       distinct_count = non_null_count AND null_count = 0 AND contains(lower(column_name), 'id') AS is_primary_key,
       k.table_kind
FROM p JOIN k ON k.table_name = p.table_name
"""


TABLE_STRUCTURE_SQL = _structure_sql()


def _hot_sql() -> str:
    from marketlens.operators.geo import ZIP_REFERENCE_SQL

    parts = []
    for entity, t, c in (("customers", "shop_customers", "customer_zip_code_prefix"), ("sellers", "shop_sellers", "seller_zip_code_prefix")):
        parts.append(
            f"(SELECT '{entity}' AS entity, CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, {c}) AS INTEGER) AS rank, "
            f"{c} AS zip_code_prefix, COUNT(*) AS rows FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY rank LIMIT 10)"
        )
    body = "\nUNION ALL\n".join(parts)
    return f"""
WITH r AS ({ZIP_REFERENCE_SQL}), h AS ({body})
SELECT entity, rank, zip_code_prefix, rows, zip_code_prefix IN (SELECT zip_code_prefix FROM r) AS in_reference FROM h
"""


HOT_JOIN_KEYS_SQL = _hot_sql()
