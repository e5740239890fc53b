"""Query jobs over a folder of tables: each takes ``(spark, root)``.

``root`` holds one Parquet table per name (``feature_lines``, ``quotes``, ...).
Every job reads whole tables and returns a DataFrame. Loads, streams and nearest
searches run Spark jobs before they return; no job collects table rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotime.operators import features as feat
from geotime.operators import geometry as geom
from geotime.operators import markets
from geotime.operators import areas, catchments, guides, lines, outlines, regions, routes, search
from geotime.functions.geohash import geohash
from geotime.functions.geojson import count_property, with_geometry
from geotime.functions.spherical import st_distance_km
from geotime.operators import proximity as prox
from geotime.plans import export, ingest, routing
from geotime.session import new_work_dir, read_table
from geotime.sources import ticks
from geotime.streaming import feature_ingest, payment_ledger, tick_enrichment
from geotime.sources import staged


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feature_lines")


def curated(spark: SparkSession, root: str) -> DataFrame:
    """Curated features of the five map layers, with the geometry struct."""
    return feat.curate_features(_lines(spark, root))


def curate_features(spark: SparkSession, root: str) -> DataFrame:
    return curated(spark, root).select(*feat.CURATED_COLUMNS)


def list_staged_files(spark: SparkSession, root: str) -> DataFrame:
    return staged.list_staged_files(_lines(spark, root))


def label_raw_lines(spark: SparkSession, root: str) -> DataFrame:
    return staged.label_raw_lines(_lines(spark, root))


def layer_counts(spark: SparkSession, root: str) -> DataFrame:
    return feat.layer_counts(feat.typed_features(_lines(spark, root)))


def type_distribution(spark: SparkSession, root: str) -> DataFrame:
    return feat.type_distribution(feat.typed_features(_lines(spark, root)))


def top_types(spark: SparkSession, root: str) -> DataFrame:
    return feat.top_types(feat.type_distribution(feat.typed_features(_lines(spark, root))))


def layer_extent(spark: SparkSession, root: str) -> DataFrame:
    return feat.layer_extent(curated(spark, root))


def shape_info(spark: SparkSession, root: str) -> DataFrame:
    return feat.shape_info(curated(spark, root))


def major_places(spark: SparkSession, root: str) -> DataFrame:
    return feat.major_places(curated(spark, root)).select(*feat.LOCATION_COLUMNS)


def station_locations(spark: SparkSession, root: str, drop_null: bool = False) -> DataFrame:
    return feat.station_locations(curated(spark, root), drop_null=drop_null).select(*feat.LOCATION_COLUMNS)


def city_locations(spark: SparkSession, root: str) -> DataFrame:
    return feat.city_locations(curated(spark, root)).select(*feat.LOCATION_COLUMNS)


def feature_id_lookup(spark: SparkSession, root: str) -> DataFrame:
    requests = read_table(spark, root, "map_requests").filter(
        (F.col("page") == "lookup") & F.col("osm_id").isNotNull()).select("request_id", "osm_id")
    places = curated(spark, root).filter(F.col("layer") == "places")
    return feat.lookup_by_id(requests, places)


# Geometry jobs ---------------------------------------------------------------



ROME = (12.482917, 41.893382)


def feature_centroids(spark: SparkSession, root: str) -> DataFrame:
    return geom.feature_centroids(curated(spark, root))


def geohash_points(spark: SparkSession, root: str, precision: int = 20) -> DataFrame:
    return geom.geohash_points(curated(spark, root), precision)


def line_endpoints(spark: SparkSession, root: str) -> DataFrame:
    return geom.line_endpoints(curated(spark, root).filter(F.col("layer") == "railways"))


def railway_geojson(spark: SparkSession, root: str) -> DataFrame:
    return geom.export_geojson(curated(spark, root).filter(F.col("layer") == "railways"))


def railway_feature_collections(spark: SparkSession, root: str) -> DataFrame:
    return geom.feature_collections(railway_geojson(spark, root), by="type")


def compare_distances_from_origin(spark: SparkSession, root: str,
                                  origin_lon: float = ROME[0], origin_lat: float = ROME[1]) -> DataFrame:
    places = feat.major_places(curated(spark, root)).filter(
        F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    return geom.compare_distances(places, origin_lon, origin_lat).select(
        "line_id", "osm_id", "name", "st_distance_km", "haversine_km", "diff_km")


# Market and payment jobs ------------------------------------------------------


def trade_quote_asof(spark: SparkSession, root: str) -> DataFrame:
    return markets.trade_quote_asof(read_table(spark, root, "trades"), read_table(spark, root, "quotes"))


def trade_quote_latest_inner(spark: SparkSession, root: str) -> DataFrame:
    return markets.trade_quote_latest_inner(read_table(spark, root, "trades"), read_table(spark, root, "quotes"))


def prior_quote_candidates(spark: SparkSession, root: str) -> DataFrame:
    return markets.prior_quote_candidates(read_table(spark, root, "trades"), read_table(spark, root, "quotes"))


def latest_quote_per_ticker(spark: SparkSession, root: str) -> DataFrame:
    return markets.latest_quote_per_ticker(read_table(spark, root, "quotes"))


def payment_rate_asof(spark: SparkSession, root: str) -> DataFrame:
    return markets.payment_rate_asof(read_table(spark, root, "payments"), read_table(spark, root, "fx_rates"))


def convert_payments_usd(spark: SparkSession, root: str) -> DataFrame:
    return markets.convert_payments_usd(read_table(spark, root, "payments"), read_table(spark, root, "fx_rates"))


def payment_prior_rate_latest(spark: SparkSession, root: str) -> DataFrame:
    return markets.payment_prior_rate_latest(read_table(spark, root, "payments"),
                                             read_table(spark, root, "fx_rates"))


def execution_cost_report(spark: SparkSession, root: str) -> DataFrame:
    """How far trade prices lay from the quotes in force, per ticker and day."""
    return markets.execution_cost(read_table(spark, root, "trades"), read_table(spark, root, "quotes"))


def late_quote_impact(spark: SparkSession, root: str) -> DataFrame:
    """Trades whose quote in force was changed by quotes that arrived late, per ticker and day."""
    return markets.late_quote_impact(read_table(spark, root, "trades"), read_table(spark, root, "quotes"))


def price_bars(spark: SparkSession, root: str, bar_minutes: int = 5) -> DataFrame:
    """Price bars per ticker, with the volume-weighted price and the quote in force at the end."""
    return markets.price_bars(read_table(spark, root, "trades"), read_table(spark, root, "quotes"), bar_minutes)


def daily_sales_usd(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per day in yen and dollars, each sale counted once."""
    return markets.daily_sales(read_table(spark, root, "payments"), read_table(spark, root, "fx_rates"))


# Proximity jobs ----------------------------------------------------------------

MILAN = (9.19, 45.4642)


def _stations(spark: SparkSession, root: str) -> DataFrame:
    return feat.station_locations(curated(spark, root), drop_null=True).select(
        "line_id", "osm_id", "name", "type", "longitude", "latitude")


def nearest_stations_to_point(spark: SparkSession, root: str, longitude: float = MILAN[0],
                              latitude: float = MILAN[1], top_n: int = 5) -> DataFrame:
    top = prox.nearest_to_point(_stations(spark, root), longitude, latitude, top_n)
    return top.select("rank", "line_id", "name", "type", "osm_id", "longitude", "latitude",
                      "st_distance_km", "haversine_km", "diff_km")


def nearest_stations_per_request(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    probes = read_table(spark, root, "map_requests").filter(
        (F.col("page") == "nearest") & F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    ).select("request_id", F.col("longitude").alias("p_lon"), F.col("latitude").alias("p_lat"))
    near = prox.nearest_join(probes, _stations(spark, root).drop("type"), k)
    return near.select("request_id", "rank", "line_id", "osm_id", "name",
                       "st_distance_km", "haversine_km", "diff_km")


def _place_station_pairs(spark: SparkSession, root: str, radius_m: float) -> DataFrame:
    cur = curated(spark, root)
    places = feat.located_places(cur).select(
        F.col("line_id").alias("place_line_id"), F.col("osm_id").alias("place_osm_id"),
        F.col("longitude").alias("p_lon"), F.col("latitude").alias("p_lat"))
    stations = feat.station_locations(cur, drop_null=True).select(
        F.col("line_id").alias("station_line_id"), F.col("osm_id").alias("station_osm_id"),
        F.col("longitude").alias("s_lon"), F.col("latitude").alias("s_lat"))
    return prox.within_distance_pairs(places, stations, radius_m, left_lon="p_lon", left_lat="p_lat",
                                      right_lon="s_lon", right_lat="s_lat")


def station_place_pairs_within_radius(spark: SparkSession, root: str, radius_m: float = 1000.0) -> DataFrame:
    return _place_station_pairs(spark, root, radius_m).select(
        "place_line_id", "station_line_id", "place_osm_id", "station_osm_id", "distance_m")


def _places_by_station_presence(spark: SparkSession, root: str, radius_m: float, how: str) -> DataFrame:
    """Only positions matter here: each is searched once, however many places or stations share it."""
    features = curated(spark, root)
    places = feat.located_places(features).select(*feat.LOCATION_COLUMNS)
    stations = _stations(spark, root).select(F.col("longitude").alias("s_lon"), F.col("latitude").alias("s_lat")).distinct()
    position = ["longitude", "latitude"]
    near = prox.within_distance_pairs(places.select(*position).distinct(), stations, radius_m, right_lon="s_lon", right_lat="s_lat").select(*position).distinct()
    return places.join(near, position, how).select(*feat.LOCATION_COLUMNS)


def places_near_any_station(spark: SparkSession, root: str, radius_m: float = 1000.0) -> DataFrame:
    return _places_by_station_presence(spark, root, radius_m, "left_semi")


def places_without_station_nearby(spark: SparkSession, root: str, radius_m: float = 1000.0) -> DataFrame:
    return _places_by_station_presence(spark, root, radius_m, "left_anti")


# Search, routing and guide jobs -------------------------------------------------


def search_places_by_name(spark: SparkSession, root: str, limit: int = 10, literal: bool = False) -> DataFrame:
    requests = read_table(spark, root, "map_requests").filter(F.col("page") == "search").select("request_id", "term")
    places = curated(spark, root).filter(F.col("layer") == "places").select(*feat.LOCATION_COLUMNS)
    return search.search_by_name(requests, places, limit, literal)


def search_places_literal(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """Name search in which percent sign, underscore and backslash match only themselves."""
    return search_places_by_name(spark, root, limit, literal=True)


def _picks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stop_picks")


def clean_pick_coordinates(spark: SparkSession, root: str) -> DataFrame:
    return routes.clean_pick_coordinates(_picks(spark, root))


def normalize_pick_records(spark: SparkSession, root: str) -> DataFrame:
    return routes.normalize_pick_records(_picks(spark, root))


def select_trip_stops(spark: SparkSession, root: str, cap: int | None = 8) -> DataFrame:
    return routes.select_trip_stops(routes.clean_pick_coordinates(_picks(spark, root)), cap)


def trip_distance_matrix(spark: SparkSession, root: str) -> DataFrame:
    return routes.trip_distance_matrix(select_trip_stops(spark, root))


def best_routes(spark: SparkSession, root: str) -> DataFrame:
    return routes.best_routes(select_trip_stops(spark, root))


def greedy_routes(spark: SparkSession, root: str) -> DataFrame:
    return routes.greedy_routes(select_trip_stops(spark, root, cap=None))


def route_legs(spark: SparkSession, root: str) -> DataFrame:
    stops = select_trip_stops(spark, root)
    return routes.route_legs(routes.best_routes(stops), stops)


def guide_prompts(spark: SparkSession, root: str) -> DataFrame:
    requests = read_table(spark, root, "map_requests").filter(F.col("page") == "guide").select(
        "request_id", "osm_id", "language")
    places = curated(spark, root).filter((F.col("layer") == "places") & F.col("osm_id").isNotNull())
    one = places.groupBy("osm_id").agg(F.min_by(F.struct("name", "type"), F.col("line_id")).alias("p")).select(
        "osm_id", "p.name", "p.type")
    return guides.guide_prompts(requests, one)


# Jobs that write tables ---------------------------------------------------------


def ingest_map_features(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_map_features(_lines(spark, root), new_work_dir(spark, "map-load"))


def export_geojson_pages(spark: SparkSession, root: str, page_size: int = 4096) -> DataFrame:
    """All map layers as GeoJSON FeatureCollections of bounded size, one file each."""
    return export.export_geojson_pages(curated(spark, root), new_work_dir(spark, "geojson"), page_size)


def load_ticks(spark: SparkSession, root: str) -> DataFrame:
    return ticks.load_ticks(read_table(spark, root, "trades"), read_table(spark, root, "quotes"),
                            new_work_dir(spark, "ticks"))


def plan_trip_routes(spark: SparkSession, root: str) -> DataFrame:
    return routing.plan_trip_routes(_picks(spark, root), new_work_dir(spark, "routes"))


def incremental_feature_ingest(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "feature-stream")
    query = feature_ingest.start_feature_ingest(spark, os.path.join(root, "feature_lines.parquet"), os.path.join(work, "tables"),
                                                os.path.join(work, "checkpoint"))
    query.awaitTermination()
    return feature_ingest.read_features(spark, os.path.join(work, "tables"))


def stream_convert_payments(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "payment-stream")
    query = payment_ledger.start_payment_ledger(spark, os.path.join(root, "payments.parquet"), read_table(spark, root, "fx_rates"),
                                                os.path.join(work, "ledger"), os.path.join(work, "checkpoint"))
    query.awaitTermination()
    return payment_ledger.read_ledger(spark, os.path.join(work, "ledger"))


def quote_activity_before_trade(spark: SparkSession, root: str, lookback_seconds: int = 300) -> DataFrame:
    """Quotes in the last minutes before each trade: number, lowest bid, highest ask, mean mid-price."""
    return markets.quote_activity(read_table(spark, root, "trades"), read_table(spark, root, "quotes"), lookback_seconds)


def stream_trade_quote_asof(spark: SparkSession, root: str) -> DataFrame:
    """Trades and quotes streamed from the files of their tables."""
    work = new_work_dir(spark, "tick-stream")
    query = tick_enrichment.start_tick_enrichment(
        spark, os.path.join(root, "trades.parquet"), os.path.join(root, "quotes.parquet"),
        os.path.join(work, "tables"), os.path.join(work, "checkpoint"))
    query.awaitTermination()
    return tick_enrichment.read_enriched(spark, os.path.join(work, "tables"))


# Area analysis --------------------------------------------------------------------


def area_service_map(spark: SparkSession, root: str) -> DataFrame:
    """Places, city density and station coverage per square of an eighth of a degree."""
    return areas.area_service_map(curated(spark, root))


def density_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Places, towns and stations per equal-area cell, from coarse to fine cells."""
    return areas.density_by_level(curated(spark, root))


# Railways and their stations --------------------------------------------------------


def _station_links(spark: SparkSession, root: str) -> DataFrame:
    features = curated(spark, root)
    return lines.station_links(feat.station_locations(features, drop_null=True), features.where("layer = 'railways'"))


def station_railway_links(spark: SparkSession, root: str) -> DataFrame:
    """The railway line nearest to every station."""
    return _station_links(spark, root).select(
        "station_line_id", "station_osm_id", "railway_line_id", "railway_osm_id", "railway_name", "railway_type", "distance_m")


def railway_station_sequence(spark: SparkSession, root: str, max_distance_m: float = 1000.0) -> DataFrame:
    """The stations of every railway line in travel order."""
    return lines.station_sequence(_station_links(spark, root), max_distance_m)


def station_catchments(spark: SparkSession, root: str) -> DataFrame:
    """The places nearest to each station, with their population and distance."""
    typed = feat.typed_features(_lines(spark, root)).where("layer in ('places', 'points')")
    features = with_geometry(typed.withColumn("population", count_property(F.col("v"), "population")), "v")
    return catchments.station_catchments(feat.station_locations(features, drop_null=True), feat.located_places(features))


# Regions and served areas ------------------------------------------------------------


def _polygons(features: DataFrame) -> DataFrame:
    return features.where("geo_kind in ('Polygon', 'MultiPolygon')").select(F.col("line_id").alias("region_id"), "geometry.parts")


def polygon_service_report(spark: SparkSession, root: str, radius_km: float = 1.0) -> DataFrame:
    """Size, centre, places, stations and served land of every mapped polygon, such as a lake."""
    features = curated(spark, root)
    report = regions.region_report(_polygons(features), features, radius_km).withColumnRenamed("region_id", "line_id")
    return features.select("line_id", "layer", "osm_id", "name", "type").join(report, "line_id")


def polygon_squares(spark: SparkSession, root: str) -> DataFrame:
    """Squares, 512 to a degree, whose centre lies in each mapped polygon."""
    return regions.region_squares(_polygons(curated(spark, root))).withColumnRenamed("region_id", "line_id")


def served_area_outlines(spark: SparkSession, root: str, radius_km: float = 1.0) -> DataFrame:
    """Connected areas of map squares near a station, with their outlines."""
    return outlines.served_areas(feat.station_locations(curated(spark, root), drop_null=True), radius_km)
