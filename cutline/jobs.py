"""Registry of the jobs available from the command line, keyed by name."""

from cutline.models import (
    career_fit,
    chance,
    effects,
    forecast,
    hosted,
    rank_estimates,
    recommendations,
    segments,
)
from cutline.plans import (
    advice,
    advice_pack,
    choices,
    crawl,
    cutoffs,
    enrichment,
    intake,
    job_market,
    outcomes,
    plan_exports,
    pool,
    pool_building,
    pool_workbooks,
    refresh,
    reports,
    requests,
    schools,
    score_pages,
    score_sheets,
    shortlists,
    supply,
    uploads,
)
from cutline.streaming import document_feed, request_feed, update_feed

JOBS = {
    job.__name__: job
    for job in (
        refresh.yearly_refresh_from_files,
        enrichment.track_plans,
        enrichment.enriched_plans,
        enrichment.enrichment_coverage,
        schools.school_dimension,
        schools.distinct_school_listings,
        schools.school_attribute_conflicts,
        schools.school_name_suggestions,
        schools.school_identity_groups,
        schools.similar_schools,
        score_pages.score_page_ingest,
        score_pages.score_table_from_pages,
        score_pages.score_distribution,
        score_pages.score_page_audit,
        crawl.score_page_fetch,
        score_sheets.clean_score_sheets,
        score_sheets.rank_table,
        score_sheets.score_percentile_lines,
        score_sheets.cumulative_count_audit,
        intake.workbook_intake,
        uploads.workbook_cells,
        uploads.workbook_column_types,
        uploads.workbook_delivery_check,
        uploads.plan_workbook_load,
        pool_workbooks.pool_workbook_load,
        pool_workbooks.pool_html_report,
        pool_workbooks.pool_band_export,
        plan_exports.plan_workbook_export,
        plan_exports.plan_tables_replace,
        supply.plan_year_changes,
        supply.seat_supply_rollup,
        supply.subject_choice_coverage,
        supply.tuition_outliers,
        supply.seats_versus_candidates,
        cutoffs.cutoff_key_conflicts,
        cutoffs.cutoff_rank_nearest,
        cutoffs.equivalent_scores,
        cutoffs.cutoff_rank_trend,
        cutoffs.school_entry_lines,
        cutoffs.approx_cutoff_quantiles,
        pool.pool_store_by_track,
        pool.top_schools_per_major,
        pool.pool_upsert,
        pool.pool_version_history,
        pool_building.pool_from_plans,
        pool_building.pool_rank_audit,
        requests.request_validation,
        requests.approx_active_students,
        shortlists.student_shortlist,
        shortlists.shortlist_major_ranks,
        shortlists.cohort_shortlists,
        shortlists.cohort_major_ranks,
        shortlists.cohort_shortlists_from_plans,
        shortlists.shortlist_changes,
        advice.reach_and_safety_counts,
        advice.programme_demand,
        advice.nearest_programmes,
        advice.band_widening,
        advice.approx_school_audience,
        outcomes.advice_outcomes,
        job_market.major_job_market,
        advice_pack.student_advice_pack,
        reports.student_workbook_export,
        reports.student_html_reports,
        reports.chart_images,
        choices.choice_list_review,
        choices.seat_allocation,
        choices.projected_cutoffs,
        choices.school_preference_scores,
        choices.majors_chosen_together,
        effects.school_major_effects,
        forecast.cutoff_rank_forecast,
        rank_estimates.missing_rank_estimates,
        chance.admission_chance,
        recommendations.major_recommendations,
        career_fit.career_fit_recommendations,
        segments.school_segments,
        hosted.batch_scoring,
        hosted.remote_model_analysis,
        request_feed.stream_request_shortlists,
        request_feed.stream_current_requests,
        request_feed.stream_request_load,
        request_feed.stream_advice_sessions,
        update_feed.stream_pool_major_ranks,
        update_feed.stream_update_alerts,
        document_feed.stream_cutoff_workbooks,
        document_feed.stream_score_histograms,
    )
}
