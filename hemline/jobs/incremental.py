"""A brand summary of current products, updated incrementally with each load.

State is stored in two tables. ``members`` has each product's current brand, price and rating.
``totals`` has sums and counts per brand and load date, with one folder per applied load. A new load
adds its own rows to the totals and retracts the members that it replaces. Keeping totals per load
date lets ``last_ingestion`` revert to an earlier date when a brand's newest products change brand.

A third table, ``applied``, stores a digest of each load's files. When a date is backfilled,
reloaded or removed, a new generation of all three tables starts from the previous day's members and
replays the later loads. Readers see the old generation until the new one commits its first totals.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, try_divide, when, xxhash64

from hemline import schema
from hemline.lake import Lake
from hemline.plans.silver import get_current_products, enrich
from hemline.runtime import run_concurrently
from hemline.sources.filesystem import list_committed_folders, list_entry_names
from hemline.sources.keyed_table import KeyedTable

_MEAN_COLUMNS = {
    "avg_selling_price": "selling_price_num",
    "avg_rating": "average_rating_num",
}

# Adding and later subtracting doubles leaves rounding errors, so sums are stored as decimals.
# Values too large for the decimal type, which only come from misparsed text, are summed separately.
_DECIMAL_TYPE = "decimal(38, 12)"
_DECIMAL_LIMIT = 1e13

_MEMBERS_SCHEMA = schema.struct_of(
    pid=schema.STRING,
    ingestion_date=schema.DATE,
    brand_norm=schema.STRING,
    **dict.fromkeys(_MEAN_COLUMNS.values(), schema.DOUBLE),
)
_APPLIED_LOADS_SCHEMA = schema.struct_of(
    ingestion_date=schema.DATE, files=schema.BIGINT
)
_GROUP_KEYS = ("brand_norm", "ingestion_date")


class CurrentBrandSummary:
    """The incremental brand summary of one lake. Its tables are versioned by load date."""

    def __init__(self, lake: Lake):
        self.lake = lake
        self._folder = lake.gold("current_brand_summary")
        committed_generations = [
            name
            for name in list_entry_names(lake.spark, self._folder)
            if list_committed_folders(lake.spark, f"{self._folder}/{name}/totals")
        ]
        self._open(committed_generations[-1] if committed_generations else None)

    def _open(self, generation: str | None = None) -> None:
        """Open the tables of the given generation, or of a new one by default."""
        spark = self.lake.spark
        generation = generation or f"{len(list_entry_names(spark, self._folder)):06d}"
        folder = f"{self._folder}/{generation}"
        self.applied = KeyedTable(
            spark, f"{folder}/applied", _APPLIED_LOADS_SCHEMA, ("ingestion_date",)
        )
        self.members = KeyedTable(spark, f"{folder}/members", _MEMBERS_SCHEMA, ("pid",))
        totals_schema = _sum_deltas(_compute_deltas(self.members.read(), sign=1)).schema
        self.totals = KeyedTable(spark, f"{folder}/totals", totals_schema, _GROUP_KEYS)

    def start(self, as_of: date, members: DataFrame | None = None) -> None:
        """Initialise the summary from the loads up to ``as_of``, unless it already exists.

        If ``members`` is not provided, it is computed in full from those loads.
        """
        if not self.totals.versions():
            version = as_of.toordinal()
            loads = self.lake.read_bronze(last_day=as_of)
            if members is None:
                members = get_current_products(
                    enrich(loads), "brand_norm", *_MEAN_COLUMNS.values()
                )
            run_concurrently(
                self.lake.spark,
                lambda: self.applied.replace(_compute_file_digests(loads), version),
                lambda: self.members.replace(members, version),
            )
            self.totals.replace(
                _sum_deltas(_compute_deltas(self.members.read(), sign=1)), version
            )

    def apply_load(self, load_date: date) -> None:
        """Apply one load to the summary. This is a no-op if the load is already included."""
        version = load_date.toordinal()
        bronze_df = self.lake.read_bronze(load_date, load_date)
        if self.applied.next_version() <= version:
            self.applied.upsert(_compute_file_digests(bronze_df), version)
        updates = enrich(bronze_df).where("pid IS NOT NULL")
        replaced_members = self.members.read(as_of=version - 1).join(
            updates.select("pid"), "pid", "left_semi"
        )
        previous_totals = self.totals.read(as_of=version - 1).withColumns(
            {"rows_added": lit(0), "rows_retracted": lit(0)}
        )
        updated_totals = _sum_deltas(
            previous_totals.unionByName(_compute_deltas(updates, sign=1)).unionByName(
                _compute_deltas(replaced_members, sign=-1)
            )
        )
        active_totals = updated_totals.where("total_products > 0 OR rows_retracted > 0")
        writes = []
        if self.members.next_version() <= version:
            writes.append(lambda: self.members.upsert(updates, version))
        if self.totals.next_version() <= version:
            writes.append(lambda: self.totals.replace(active_totals, version))
        run_concurrently(self.lake.spark, *writes)

    def catch_up(self) -> None:
        """Sync the summary with bronze, handling new, changed and removed loads."""
        bronze_digests = dict(_compute_file_digests(self.lake.read_bronze()).collect())
        if not self.totals.versions():
            if bronze_digests:
                self._open()
                self.start(as_of=max(bronze_digests))
            return
        changed_digests = (
            bronze_digests.items() ^ dict(self.applied.read().collect()).items()
        )
        first_changed_date = min((day for day, _ in changed_digests), default=date.max)
        if first_changed_date.toordinal() < self.applied.next_version():
            previous_day = first_changed_date - timedelta(days=1)
            previous_members = self.members
            has_snapshot = previous_members.versions()[0] <= previous_day.toordinal()
            self._open()
            self.start(
                previous_day,
                (
                    previous_members.read(as_of=previous_day.toordinal())
                    if has_snapshot
                    else None
                ),
            )
        first_missing_version = min(
            self.members.next_version(), self.totals.next_version()
        )
        for load_date in sorted(bronze_digests):
            if load_date.toordinal() >= first_missing_version:
                self.apply_load(load_date)

    def read(self, as_of: date | None = None) -> DataFrame:
        """Summarise brands that have products, with the last load's added and retracted counts."""
        totals = self.totals.read(as_of and as_of.toordinal())
        active_load_date = when(col("total_products") > 0, col("ingestion_date"))
        summary = totals.groupBy("brand_norm").agg(
            F.sum("total_products").alias("total_products"),
            *(
                _mean_from_totals(mean_col).alias(mean_col)
                for mean_col in _MEAN_COLUMNS
            ),
            F.max(active_load_date).alias("last_ingestion"),
            F.sum("rows_added").alias("rows_added"),
            F.sum("rows_retracted").alias("rows_retracted"),
        )
        return summary.where("total_products > 0")


def _compute_file_digests(loads: DataFrame) -> DataFrame:
    """Hash each load's file metadata for change detection, without reading any data columns."""
    file_hash = xxhash64(
        *(f"_metadata.file_{field}" for field in ("name", "size", "modification_time"))
    )
    file_hashes = loads.select("ingestion_date", file_hash.alias("file")).distinct()
    return file_hashes.groupBy("ingestion_date").agg(bit_xor("file").alias("files"))


def _compute_deltas(members: DataFrame, sign: int) -> DataFrame:
    """Compute each product's delta to the totals. A ``sign`` of 1 adds it and -1 retracts it."""
    exprs = {
        "total_products": f"{sign}",
        "rows_added": f"{int(sign > 0)}",
        "rows_retracted": f"{int(sign < 0)}",
    }
    for mean_col, value_col in _MEAN_COLUMNS.items():
        overflows = f"abs({value_col}) >= {_DECIMAL_LIMIT}"
        exprs[f"{mean_col}_count"] = f"IF({value_col} IS NULL, 0, {sign})"
        exprs[f"{mean_col}_sum"] = (
            f"CAST(IF({overflows}, 0, {sign} * {value_col}) AS {_DECIMAL_TYPE})"
        )
        exprs[f"{mean_col}_huge_count"] = f"IF({overflows}, {sign}, 0)"
        exprs[f"{mean_col}_huge_sum"] = f"IF({overflows}, {sign} * {value_col}, 0)"
    return members.selectExpr(
        *_GROUP_KEYS, *(f"{expr} AS {name}" for name, expr in exprs.items())
    )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).alias(name) for name in deltas.columns if name not in _GROUP_KEYS
    )
    return deltas.groupBy(*_GROUP_KEYS).agg(*sums)


def _mean_from_totals(mean_col: str) -> Column:
    overflow_sum = when(
        col(f"{mean_col}_huge_count") > 0, col(f"{mean_col}_huge_sum")
    ).otherwise(0.0)
    return try_divide(
        F.sum(f"{mean_col}_sum").cast("double") + F.sum(overflow_sum),
        F.sum(f"{mean_col}_count"),
    )
