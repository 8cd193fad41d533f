"""Location aspect: validated coordinates, stated and derived country, elevation, depth, uncertainty."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biorecords.functions.text import clean, col_or_null, issue_if, issues_of, norm, once, real_of
from biorecords.operators.geocode import DEFAULT_CELL_DEGREES, geocode, stored_index, with_country
from biorecords.session import materialize


def country_lookup(countries: DataFrame) -> DataFrame:
    """`(key, by_code, by_name)`: the least code of the countries whose normalised code or name is `key`."""
    keys = countries.select(
        "countryCode",
        F.explode(F.array(
            F.struct(norm(F.col("countryCode")).alias("key"), F.lit(True).alias("is_code")),
            F.struct(norm(F.col("countryName")).alias("key"), F.lit(False).alias("is_code")),
        )).alias("k"),
    )
    return materialize(keys.where("k.key != ''").groupBy("k.key").agg(
        F.min(F.when(F.col("k.is_code"), F.col("countryCode"))).alias("by_code"),
        F.min(F.when(~F.col("k.is_code"), F.col("countryCode"))).alias("by_name"),
    ))


def coordinates(df: DataFrame) -> Column:
    """`struct<lat, lon, issues>` from the published coordinates: swapped when only that is in range."""
    texts = [clean(col_or_null(c, df.columns)) for c in ("decimalLatitude", "decimalLongitude")]

    def place(p: Column) -> Column:
        lat, lon = p["lat"], p["lon"]
        numeric = lat.isNotNull() & lon.isNotNull()
        in_range = numeric & (F.abs(lat) <= 90) & (F.abs(lon) <= 180)
        swapped = numeric & ~in_range & (F.abs(lon) <= 90) & (F.abs(lat) <= 180)
        return F.struct(
            F.when(in_range, lat).when(swapped, lon).alias("lat"),
            F.when(in_range, lon).when(swapped, lat).alias("lon"),
            F.concat(
                issue_if(p["present"] & ~numeric, "COORDINATE_INVALID"),
                issue_if(swapped, "COORDINATE_SWAPPED"),
                issue_if(numeric & ~in_range & ~swapped, "COORDINATE_OUT_OF_RANGE"),
            ).alias("issues"),
        )

    def parsed(t: Column) -> Column:
        present = t["lat"].isNotNull() | t["lon"].isNotNull()
        return F.struct(real_of(t["lat"]).alias("lat"), real_of(t["lon"]).alias("lon"), present.alias("present"))

    return once(F.struct(texts[0].alias("lat"), texts[1].alias("lon")), lambda t: once(parsed(t), place))


def countries_of_points(df: DataFrame, countries: DataFrame, cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """`(_lat, _lon, _geocoded)`: the country of every distinct point of `df`, without (0, 0) and points in no country."""
    # Distinct texts first: so each is parsed once, and joins that `df` has gained since its records were read are not run for it.
    texts = df.select(*[col_or_null(c, df.columns).alias(c) for c in ("decimalLatitude", "decimalLongitude")]).distinct()
    points = texts.select(coordinates(texts).alias("p")).select(F.col("p.lat").alias("_lat"), F.col("p.lon").alias("_lon"))
    points = points.distinct().where("_lat IS NOT NULL AND NOT (_lat = 0 AND _lon = 0)")
    return materialize(geocode(points, countries, "_lat", "_lon", ["_lat", "_lon"], out="_geocoded", cell=cell))


def _range_term(lo_raw: Column, hi_raw: Column) -> Column:
    """`struct<value, bad>`: the middle of a published minimum and maximum, or the one that is given."""

    def middle(p: Column) -> Column:
        bad = (p["has_lo"] & p["lo"].isNull()) | (p["has_hi"] & p["hi"].isNull())
        value = F.coalesce((p["lo"] + p["hi"]) / 2, p["lo"], p["hi"])
        return F.struct(F.when(~bad, value).alias("value"), bad.alias("bad"))

    def parsed(t: Column) -> Column:
        return F.struct(
            real_of(t["lo"]).alias("lo"), real_of(t["hi"]).alias("hi"),
            t["lo"].isNotNull().alias("has_lo"), t["hi"].isNotNull().alias("has_hi"),
        )

    return once(F.struct(lo_raw.alias("lo"), hi_raw.alias("hi")), lambda t: once(parsed(t), middle))


def interpret_location(df: DataFrame, countries: DataFrame, keep_geocoded: bool = False,
                       cell: float = DEFAULT_CELL_DEGREES, points_of: DataFrame | None = None) -> DataFrame:
    """Add a `location` struct column.

    Rules, in order: one coordinate or a non-numeric one gives COORDINATE_INVALID
    and both NULL; out of range is swapped when that is in range
    (COORDINATE_SWAPPED), else both NULL with COORDINATE_OUT_OF_RANGE; (0, 0) is
    kept but not geocoded (COORDINATE_ZERO). The stated `countryCode`, else
    `country`, is resolved against the polygon table by `norm`
    (COUNTRY_INVALID on a miss). The point is geocoded against the polygons:
    with no stated country the derived one is used (COUNTRY_DERIVED); a
    differing stated one is kept (COUNTRY_MISMATCH). Elevation and depth are the
    midpoint of their minimum and maximum, uncertainty must be positive.

    A polygon index that is small enough is broadcast, and each record looked up
    where it is. With a larger one, distinct points are geocoded, stored in the
    checkpoint folder and joined back by point; `points_of` then names rows that
    have all points of `df` and are cheaper to read.
    With `keep_geocoded` the derived code is also kept as `geocodedCountry`.
    """
    cols = df.columns
    lookup = country_lookup(countries)
    index, small = stored_index(countries, cell)

    def text(term: str) -> Column:
        return clean(col_or_null(term, cols))

    staged = df.withColumns(
        {
            "_place": coordinates(df),
            "_code": text("countryCode"),
            "_name": text("country"),
            "_elev": _range_term(text("minimumElevationInMeters"), text("maximumElevationInMeters")),
            "_depth": _range_term(text("minimumDepthInMeters"), text("maximumDepthInMeters")),
            "_unc_raw": text("coordinateUncertaintyInMeters"),
        }
    )
    staged = staged.withColumns(
        {"_lat": F.col("_place.lat"), "_lon": F.col("_place.lon"), "_unc": once(real_of(F.col("_unc_raw")), lambda u: F.when(u > 0, u))}
    )
    if small:
        not_zero = F.when((F.col("_lat") != 0) | (F.col("_lon") != 0), F.col("_lat"))
        placed = with_country(staged.withColumn("_known_lat", not_zero), index, "_known_lat", "_lon", "_geocoded", cell)
    else:
        found = countries_of_points(df if points_of is None else points_of, countries, cell)
        placed = staged.join(found, ["_lat", "_lon"], "left")
    codes = lookup.where("by_code IS NOT NULL").select(F.col("key").alias("_code_key"), F.col("by_code").alias("_by_code"))
    names = lookup.where("by_name IS NOT NULL").select(F.col("key").alias("_name_key"), F.col("by_name").alias("_by_name"))
    joined = placed.join(codes, norm(F.col("_code")) == F.col("_code_key"), "left").join(
        names, norm(F.col("_name")) == F.col("_name_key"), "left"
    )
    by_code, by_name = F.col("_by_code"), F.col("_by_name")
    country_invalid = by_code.isNull() & (F.col("_code").isNotNull() | (F.col("_name").isNotNull() & by_name.isNull()))
    zero = (F.col("_lat") == 0) & (F.col("_lon") == 0)
    stated, geo = F.coalesce(by_code, by_name), F.col("_geocoded")
    location = F.struct(
        F.col("_lat").alias("latitude"),
        F.col("_lon").alias("longitude"),
        F.coalesce(stated, geo).alias("countryCode"),
        F.col("_elev.value").alias("elevation"),
        F.col("_depth.value").alias("depth"),
        F.col("_unc").alias("uncertaintyMeters"),
        issues_of(
            F.col("_place.issues"),
            issue_if(F.coalesce(zero, F.lit(False)), "COORDINATE_ZERO"),
            issue_if(country_invalid, "COUNTRY_INVALID"),
            issue_if(stated.isNull() & geo.isNotNull(), "COUNTRY_DERIVED"),
            issue_if(stated.isNotNull() & geo.isNotNull() & (stated != geo), "COUNTRY_MISMATCH"),
            issue_if(F.col("_elev.bad"), "ELEVATION_INVALID"),
            issue_if(F.col("_depth.bad"), "DEPTH_INVALID"),
            issue_if(F.col("_unc_raw").isNotNull() & F.col("_unc").isNull(), "UNCERTAINTY_INVALID"),
        ).alias("issues"),
    )
    out = joined.withColumn("location", location)
    if keep_geocoded:
        out = out.withColumnRenamed("_geocoded", "geocodedCountry")
    drop = [c for c in out.columns if c.startswith("_") and c not in cols]
    return out.drop(*drop)
