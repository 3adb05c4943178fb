"""The registry of jobs by name, used by the command line and the tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cellarlens.plans import (approx, audience, catalog, changes, collaborative, enforcement, evaluation, factors,
                              features, feed, imports, integrity, neighbors, popularity, refresh, similar)
from cellarlens.streaming import feed as stream_feed
from cellarlens.streaming import popularity as stream_popularity
from cellarlens.streaming import uploads as stream_uploads

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "popular_wines": popularity.popular_wines,
    "rating_prior": popularity.rating_prior,
    "weighted_scores": popularity.weighted_scores,
    "top_rated_wines": popularity.top_rated_wines,
    "popular_wines_by_type": popularity.popular_wines_by_type,
    "wine_rating_stats": popularity.wine_rating_stats,
    "rating_stats_by_name": popularity.rating_stats_by_name,
    "export_popular_json": catalog.export_popular_json,
    "wine_catalog": catalog.wine_catalog,
    "split_multivalue_columns": catalog.split_multivalue_columns,
    "wine_rating_rows": catalog.wine_rating_rows,
    "wine_user_rating_rows": catalog.wine_user_rating_rows,
    "collapse_ratings": catalog.collapse_ratings,
    "rating_matrix_wide": catalog.rating_matrix_wide,
    "preview_wines": catalog.preview_wines,
    "find_wine_by_name": catalog.find_wine_by_name,
    "table_profile": catalog.table_profile,
    "rating_histogram": catalog.rating_histogram,
    "write_typed_tables": catalog.write_typed_tables,
    "column_checks": integrity.column_checks,
    "key_duplicates": integrity.key_duplicates,
    "folded_name_duplicates": integrity.folded_name_duplicates,
    "orphan_ratings": integrity.orphan_ratings,
    "orphan_child_rows": integrity.orphan_child_rows,
    "catalog_source_mismatch": integrity.catalog_source_mismatch,
    "normalized_attributes": features.normalized_attributes,
    "attribute_soup": features.attribute_soup,
    "attribute_term_counts": features.attribute_term_counts,
    "pairing_tokens": features.pairing_tokens,
    "pairing_term_counts": features.pairing_term_counts,
    "pairing_idf": features.pairing_idf,
    "tfidf_weights": features.tfidf_weights,
    "similar_by_ratings": similar.similar_by_ratings,
    "similar_by_ratings_all": similar.similar_by_ratings_all,
    "similar_by_ratings_batch": similar.similar_by_ratings_batch,
    "similar_by_region_tokens": similar.similar_by_region_tokens,
    "similar_by_all_attributes": similar.similar_by_all_attributes,
    "similar_by_pairing_text": similar.similar_by_pairing_text,
    "neighbors_by_ratings": neighbors.neighbors_by_ratings,
    "neighbors_by_region_tokens": neighbors.neighbors_by_region_tokens,
    "neighbors_by_all_attributes": neighbors.neighbors_by_all_attributes,
    "neighbors_by_pairing_text": neighbors.neighbors_by_pairing_text,
    "neighbors_restartable": neighbors.neighbors_restartable,
    "refresh_neighbors_after_feed": neighbors.refresh_neighbors_after_feed,
    "approx_similar_by_ratings": neighbors.approx_similar_by_ratings,
    "rating_similarity_pairs": collaborative.rating_similarity_pairs,
    "user_recommendations_item_based": collaborative.user_recommendations_item_based,
    "user_similarity_top": collaborative.user_similarity_top,
    "user_knn_rating_prediction": collaborative.user_knn_rating_prediction,
    "factor_model_ratings": factors.factor_model_ratings,
    "factor_model_top_wines": factors.factor_model_top_wines,
    "approx_distinct_raters": approx.approx_distinct_raters,
    "approx_rating_quantiles": approx.approx_rating_quantiles,
    "approx_vote_threshold": approx.approx_vote_threshold,
    "approx_heavy_hitter_wines": approx.approx_heavy_hitter_wines,
    "parse_upload_wines": imports.parse_upload_wines,
    "parse_upload_users": imports.parse_upload_users,
    "parse_upload_ratings": imports.parse_upload_ratings,
    "upload_rejects": imports.upload_rejects,
    "assign_missing_wine_ids": imports.assign_missing_wine_ids,
    "merge_uploaded_wines": imports.merge_uploaded_wines,
    "merge_uploaded_users": imports.merge_uploaded_users,
    "merge_uploaded_ratings": imports.merge_uploaded_ratings,
    "import_uploads": imports.import_uploads,
    "stream_import_uploads": stream_uploads.stream_import_uploads,
    "late_event_report": feed.late_event_report,
    "upsert_rating_feed": stream_feed.upsert_rating_feed,
    "stream_dedup_feed": stream_feed.stream_dedup_feed,
    "stream_wine_stats": stream_feed.stream_wine_stats,
    "stream_daily_counts": stream_feed.stream_daily_counts,
    "stream_popular_wines": stream_popularity.stream_popular_wines,
    "rating_history": feed.rating_history,
    "enforce_schema": enforcement.enforce_schema,
    "refresh_recommendations": refresh.refresh_recommendations,
    "evaluate_recommenders": evaluation.evaluate_recommenders,
    "recommend_for_every_user": audience.recommend_for_every_user,
    "new_wines_for_users": audience.new_wines_for_users,
    "import_change_log": changes.import_change_log,
}
