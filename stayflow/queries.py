"""Registry of queries by name. Each runs on a data directory as ``function(spark, data_dir)``."""

from stayflow.models import (
    demand,
    pricing,
    ratings,
    recommendations,
    review_text,
    segments,
    topics,
)
from stayflow.plans import dimensions, history, merges
from stayflow.quality import bookings as booking_audits
from stayflow.quality import consistency, deliveries, drift, keys, landing, quarantine
from stayflow.reports import (
    bookings,
    guests,
    locations,
    occupancy,
    payments,
    revenue,
    reviews,
    sketches,
    timing,
)

LOAD_QUERIES = (
    history.bookings_enriched,
    history.payments_normalized,
    history.reviews_normalized,
    history.bookings_valid_append,
    history.payments_valid_append,
    history.reviews_valid_append,
    history.bookings_fact_load,
    history.payments_fact_load,
    history.reviews_fact_load,
    merges.bookings_upsert,
    merges.booking_version_history,
    dimensions.listing_rating_refresh,
)
AUDIT_QUERIES = (
    quarantine.bookings_quarantine,
    quarantine.payments_quarantine,
    quarantine.reviews_quarantine,
    quarantine.quarantine_recovery,
    quarantine.quarantine_review_sample,
    landing.feed_arrival_check,
    landing.feed_header_check,
    landing.malformed_record_report,
    deliveries.daily_quality_report,
    deliveries.rule_violation_counts,
    deliveries.gate_blind_spots,
    deliveries.feed_anomaly_days,
    drift.feed_column_profile,
    drift.feed_value_drift,
    keys.repeated_id_audit,
    keys.orphan_payments,
    keys.referential_integrity_report,
    keys.id_repair_candidates,
    keys.dimension_key_audit,
    booking_audits.late_booking_report,
    booking_audits.double_bookings,
    booking_audits.booking_price_outliers,
    consistency.double_charges,
    consistency.duplicate_guest_accounts,
    consistency.listing_country_conflicts,
)
REPORT_QUERIES = (
    bookings.booking_star,
    bookings.booking_funnel,
    bookings.stay_patterns,
    revenue.revenue_by_listing_month,
    revenue.revenue_rollup,
    revenue.weekly_booking_trend,
    revenue.top_listings_per_city,
    revenue.host_scorecard,
    timing.booking_pace,
    timing.revenue_restatements,
    payments.paid_vs_booked,
    payments.receivables_aging,
    payments.payment_method_mix,
    occupancy.city_nightly_occupancy,
    occupancy.listing_vacancy_gaps,
    guests.guest_lifetime_value,
    guests.guest_cohort_retention,
    guests.guest_travel_flows,
    reviews.mean_rating_by_listing,
    reviews.review_stay_match,
    reviews.review_term_ratings,
    locations.location_grid_counts,
    sketches.approx_distinct_guests,
    sketches.approx_price_quantiles,
    sketches.approx_frequent_keys,
)
MODEL_QUERIES = (
    ratings.bias_adjusted_ratings,
    ratings.review_ring_groups,
    pricing.nightly_price_model,
    review_text.missing_rating_estimate,
    topics.review_topics,
    recommendations.listing_recommendations,
    segments.guest_segments,
    demand.city_demand_forecast,
)

QUERIES = {
    query.__name__: query
    for query in (*LOAD_QUERIES, *AUDIT_QUERIES, *REPORT_QUERIES, *MODEL_QUERIES)
}
