"""Read-only reports: each job reads the tables in ``data_dir`` and returns a DataFrame.

These are the entry points a scheduler or notebook calls; the transforms they
run live in ``flightlens.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.functions.delay import delay_class
from flightlens.functions.messages import decode_requests
from flightlens.ml import features
from flightlens.operators import connections, drift, fleet, messages, pages, requests, rotations, search, summaries
from flightlens.sources import tables


# --- flights -----------------------------------------------------------------

def route_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, mean arrival delay and late share per directed route."""
    return summaries.route_delay_stats(tables.flights(spark, data_dir))


def route_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of arrival delay per route."""
    return summaries.route_delay_quantiles(tables.flights(spark, data_dir))


def route_distance_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes whose recorded distance differs between flights."""
    return summaries.route_distance_conflicts(tables.flights(spark, data_dir))


def routes_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten longest directed routes by mean distance."""
    return summaries.routes_by_distance(summaries.route_distances(tables.flights(spark, data_dir)))


def carrier_monthly_delay_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per carrier, month and arrival delay class."""
    return summaries.carrier_monthly_delay_classes(tables.flights(spark, data_dir))


def arrival_delay_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per arrival delay class."""
    return summaries.arrival_delay_buckets(tables.flights(spark, data_dir))


def cancellation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled, cancelled and diverted flights per carrier and month."""
    return summaries.cancellation_summary(tables.flights(spark, data_dir))


def flights_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per calendar month for the monthly totals chart."""
    return summaries.flights_by_month(tables.flights(spark, data_dir))


def schedule_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled departure and arrival of every flight as UTC timestamps."""
    return summaries.schedule_timestamps(tables.flights(spark, data_dir))


def overnight_flights_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled overnight flights per directed route."""
    return summaries.overnight_flights_by_route(tables.flights(spark, data_dir))


def parse_flight_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct stored flight date text with its calendar date."""
    return summaries.parse_flight_dates(tables.flights(spark, data_dir))


def airport_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and cancellations per airport and day."""
    return summaries.airport_daily_traffic(tables.flights(spark, data_dir))


def airplane_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, air time and distinct routes per airplane and month."""
    return summaries.airplane_utilisation(tables.flights(spark, data_dir))


def duplicate_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight records stored more than once."""
    return summaries.duplicate_flight_records(tables.flights(spark, data_dir))


def distinct_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight records with exact duplicates removed."""
    return summaries.distinct_rows(tables.flights(spark, data_dir))


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of the flights table's columns that have nulls."""
    return summaries.null_audit(tables.flights(spark, data_dir))


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather delays in labelled bins for the delays chart."""
    return summaries.delay_histogram(tables.flights(spark, data_dir))


# --- fleet -------------------------------------------------------------------

def unregistered_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tails that fly but are missing from the registry."""
    return fleet.unregistered_tails(tables.flights(spark, data_dir),
                                    tables.airplanes(spark, data_dir))


def carrier_fleet_manufacturers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's flown fleet by manufacturer."""
    return fleet.carrier_fleet_manufacturers(tables.flights(spark, data_dir),
                                             tables.airplanes(spark, data_dir))


def approx_fleet_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct airplanes per carrier."""
    return fleet.approx_fleet_size(tables.flights(spark, data_dir))


def manufacturer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered airplanes per manufacturer."""
    return fleet.manufacturer_totals(tables.airplanes(spark, data_dir))


def flights_per_airplane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airplane's flight history in one row."""
    return fleet.flights_per_airplane(tables.flights(spark, data_dir))


def airplanes_per_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's distinct tails and fleet size."""
    return fleet.airplanes_per_carrier(tables.flights(spark, data_dir))


def airline_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airline profiles paired with their fleets."""
    return fleet.airline_profile(tables.airlines(spark, data_dir),
                                 tables.flights(spark, data_dir))


# --- queued requests ----------------------------------------------------------

def coerce_form_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed form fields of every queued request."""
    return requests.coerce_form_requests(tables.prediction_tasks(spark, data_dir))


def daily_request_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queued requests per day and carrier."""
    return requests.daily_request_volume(tables.prediction_tasks(spark, data_dir))


def unknown_route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests for routes that were never flown."""
    return requests.unknown_route_requests(tables.prediction_tasks(spark, data_dir),
                                           tables.flights(spark, data_dir))


def delay_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display labels for the classes of prepared requests (class of DepDelay)."""
    good, _ = requests.prepare_requests(tables.prediction_tasks(spark, data_dir),
                                        tables.flights(spark, data_dir))
    labelled = requests.label_predictions(requests.with_stand_in_prediction(good))
    return labelled.select("RequestId", "Prediction", "label")


# --- request topic -------------------------------------------------------------

def validate_request_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic message classified as a valid request or a reject."""
    return messages.validate_request_messages(tables.request_messages(spark, data_dir))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request ids delivered more than once."""
    return messages.redelivery_report(tables.request_messages(spark, data_dir))


def request_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how long requests took to reach the topic."""
    return messages.request_ingest_lag(tables.request_messages(spark, data_dir))


def response_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll answer for every request id on the topic (stand-in responses)."""
    decoded = decode_requests(tables.request_messages(spark, data_dir))
    return messages.response_status(decoded.withColumn("Prediction", delay_class("DepDelay")))


def keyed_response_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses shaped for the keyed store, one per request id."""
    msgs = tables.request_messages(spark, data_dir)
    return messages.keyed_rows(messages.first_delivery(messages.stand_in_responses(msgs)))


def topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole request topic from its start."""
    return messages.topic_replay(tables.request_messages(spark, data_dir), "earliest")


# --- search --------------------------------------------------------------------

def search_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requested page of 15 flights for every logged flight search."""
    return search.search_flights(tables.flight_searches(spark, data_dir), tables.flights(spark, data_dir))


def flight_search_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The true number of matching flights of every logged flight search."""
    return search.flight_search_totals(tables.flight_searches(spark, data_dir),
                                       tables.flights(spark, data_dir))


def explain_empty_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which field stands in the way of every flight search without a match."""
    return search.explain_empty_searches(tables.flight_searches(spark, data_dir), tables.flights(spark, data_dir))


def search_airplanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requested page of five airplanes for every logged airplane search."""
    return search.search_airplanes(tables.airplane_searches(spark, data_dir),
                                   tables.airplanes(spark, data_dir))


def airplane_search_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The true number of matching airplanes of every logged airplane search."""
    return search.airplane_search_totals(tables.airplane_searches(spark, data_dir),
                                         tables.airplanes(spark, data_dir))


# --- pages -----------------------------------------------------------------------

def lookup_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight named by every flight page view."""
    return pages.lookup_flight(tables.page_views(spark, data_dir), tables.flights(spark, data_dir))


def list_route_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day's flights of the route of every route page view."""
    return pages.list_route_flights(tables.page_views(spark, data_dir), tables.flights(spark, data_dir))


def airplane_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry entry and flight history summary for every airplane page view."""
    return pages.airplane_page(tables.page_views(spark, data_dir), tables.airplanes(spark, data_dir),
                               tables.flights(spark, data_dir))


def airline_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile and fleet size for every airline page view."""
    return pages.airline_page(tables.page_views(spark, data_dir), tables.airlines(spark, data_dir),
                              tables.flights(spark, data_dir))


# --- added reports ---------------------------------------------------------------

def carrier_on_time_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers ranked per month by on-time arrival share."""
    return summaries.carrier_on_time_ranking(tables.flights(spark, data_dir))


def route_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean arrival delay per route with its change from the previous month."""
    return summaries.route_delay_trend(tables.flights(spark, data_dir))


def delay_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes of delay by cause per carrier and month, with shares."""
    return summaries.delay_cause_breakdown(tables.flights(spark, data_dir))


def tail_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled ground time between consecutive legs of each airplane and day."""
    return summaries.tail_turnarounds(tables.flights(spark, data_dir))


def delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often late arrivals make an airplane's next leg depart late, per carrier and month."""
    return summaries.delay_propagation(tables.flights(spark, data_dir))


# --- rotations, connections and drift ----------------------------------------

def late_aircraft_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes of each leg's late-aircraft delay that the previous leg and the turnaround explain."""
    return rotations.late_aircraft_attribution(tables.rotation_legs(spark, data_dir))


def trace_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs whose lateness later legs inherited, with what it cost them."""
    return rotations.trace_delay_chains(tables.rotation_legs(spark, data_dir))


def suggest_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shortest one-stop connection of every request whose route was never flown."""
    return connections.suggest_connections(tables.prediction_tasks(spark, data_dir), tables.flights(spark, data_dir))


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the requests' carriers, airports, routes and delays differ from the training rows'."""
    return drift.request_drift(requests.coerce_form_requests(tables.prediction_tasks(spark, data_dir)),
                               features.training_rows(tables.flights(spark, data_dir)))
