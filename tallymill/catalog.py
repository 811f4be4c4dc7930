"""Registry of all jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallymill.plans.accounts.account_erasure import account_erasure
from tallymill.plans.accounts.account_metric_correlations import (
    account_metric_correlations,
)
from tallymill.plans.accounts.account_sessions import account_sessions
from tallymill.plans.accounts.cohort_retention import cohort_retention
from tallymill.plans.accounts.identity_stitching import identity_stitching
from tallymill.plans.accounts.lapsed_payers import lapsed_payers
from tallymill.plans.accounts.plan_migrations import plan_migrations
from tallymill.plans.accounts.purchase_funnel import purchase_funnel
from tallymill.plans.accounts.referral_lineage import referral_lineage
from tallymill.plans.accounts.rolling_active_accounts import rolling_active_accounts
from tallymill.plans.accounts.time_to_first_purchase import time_to_first_purchase
from tallymill.plans.accounts.weekly_growth_accounting import weekly_growth_accounting
from tallymill.plans.experiments.experiment_adjusted_lift import (
    experiment_adjusted_lift,
)
from tallymill.plans.experiments.experiment_balance import experiment_balance
from tallymill.plans.experiments.experiment_readout import experiment_readout
from tallymill.plans.loads.account_plan_history import account_plan_history
from tallymill.plans.loads.account_state_merge import account_state_merge
from tallymill.plans.loads.daily_usage_refresh import daily_usage_refresh
from tallymill.plans.loads.sales_mart_load import sales_mart_load
from tallymill.plans.loads.settlement_file_load import settlement_file_load
from tallymill.plans.loads.usage_log_load import usage_log_load
from tallymill.plans.models.account_segments import account_segments
from tallymill.plans.models.churn_scores import churn_scores
from tallymill.plans.models.product_recommendations import product_recommendations
from tallymill.plans.models.traffic_forecast import traffic_forecast
from tallymill.plans.quality.column_profile import column_profile
from tallymill.plans.quality.data_quality_report import data_quality_report
from tallymill.plans.quality.delivery_delay_report import delivery_delay_report
from tallymill.plans.quality.duplicate_charges import duplicate_charges
from tallymill.plans.quality.payment_audit_sample import payment_audit_sample
from tallymill.plans.quality.refund_audit import refund_audit
from tallymill.plans.quality.settlement_reconciliation import settlement_reconciliation
from tallymill.plans.quality.traffic_mix_drift import traffic_mix_drift
from tallymill.plans.revenue.account_rfm_scores import account_rfm_scores
from tallymill.plans.revenue.campaign_return_report import campaign_return_report
from tallymill.plans.revenue.cohort_lifetime_value import cohort_lifetime_value
from tallymill.plans.revenue.currency_effect_report import currency_effect_report
from tallymill.plans.revenue.daily_kpi_report import daily_kpi_report
from tallymill.plans.revenue.failed_payment_recovery import failed_payment_recovery
from tallymill.plans.revenue.metric_change_drivers import metric_change_drivers
from tallymill.plans.revenue.monthly_revenue_report import monthly_revenue_report
from tallymill.plans.revenue.multi_touch_attribution import multi_touch_attribution
from tallymill.plans.revenue.pricing_summary import pricing_summary
from tallymill.plans.revenue.product_tree_revenue import product_tree_revenue
from tallymill.plans.revenue.products_bought_together import products_bought_together
from tallymill.plans.revenue.revenue_bridge import revenue_bridge
from tallymill.plans.revenue.revenue_concentration import revenue_concentration
from tallymill.plans.revenue.settlement_fee_report import settlement_fee_report
from tallymill.plans.revenue.weekly_product_trend import weekly_product_trend
from tallymill.plans.usage.app_release_health import app_release_health
from tallymill.plans.usage.approx_active_devices import approx_active_devices
from tallymill.plans.usage.approx_frequent_pages import approx_frequent_pages
from tallymill.plans.usage.approx_response_percentiles import (
    approx_response_percentiles,
)
from tallymill.plans.usage.feature_flag_error_rates import feature_flag_error_rates
from tallymill.plans.usage.landing_page_report import landing_page_report
from tallymill.plans.usage.page_transitions import page_transitions
from tallymill.plans.usage.peak_online_devices import peak_online_devices
from tallymill.plans.usage.response_time_percentiles import response_time_percentiles
from tallymill.plans.usage.search_term_report import search_term_report
from tallymill.plans.usage.shareable_usage_export import shareable_usage_export
from tallymill.plans.usage.top_pages_by_country import top_pages_by_country
from tallymill.plans.usage.traffic_anomalies import traffic_anomalies
from tallymill.plans.usage.usage_by_local_hour import usage_by_local_hour
from tallymill.plans.usage.usage_by_plan_at_event_time import (
    usage_by_plan_at_event_time,
)
from tallymill.plans.usage.usage_crosstab import usage_crosstab
from tallymill.plans.usage.usage_cube import usage_cube
from tallymill.streaming.stream_account_spend import stream_account_spend
from tallymill.streaming.stream_checkout_payment_match import (
    stream_checkout_payment_match,
)
from tallymill.streaming.stream_delivery_monitor import stream_delivery_monitor
from tallymill.streaming.stream_device_sessions import stream_device_sessions
from tallymill.streaming.stream_error_alerts import stream_error_alerts
from tallymill.streaming.stream_hourly_usage import stream_hourly_usage

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        account_plan_history,
        account_state_merge,
        daily_usage_refresh,
        sales_mart_load,
        settlement_file_load,
        usage_log_load,
        column_profile,
        data_quality_report,
        delivery_delay_report,
        duplicate_charges,
        payment_audit_sample,
        refund_audit,
        settlement_reconciliation,
        traffic_mix_drift,
        account_rfm_scores,
        campaign_return_report,
        cohort_lifetime_value,
        currency_effect_report,
        daily_kpi_report,
        failed_payment_recovery,
        metric_change_drivers,
        monthly_revenue_report,
        multi_touch_attribution,
        pricing_summary,
        product_tree_revenue,
        products_bought_together,
        revenue_bridge,
        revenue_concentration,
        settlement_fee_report,
        weekly_product_trend,
        app_release_health,
        approx_active_devices,
        approx_frequent_pages,
        approx_response_percentiles,
        feature_flag_error_rates,
        landing_page_report,
        page_transitions,
        peak_online_devices,
        response_time_percentiles,
        search_term_report,
        shareable_usage_export,
        top_pages_by_country,
        traffic_anomalies,
        usage_by_local_hour,
        usage_by_plan_at_event_time,
        usage_crosstab,
        usage_cube,
        account_erasure,
        account_metric_correlations,
        account_sessions,
        cohort_retention,
        identity_stitching,
        lapsed_payers,
        plan_migrations,
        purchase_funnel,
        referral_lineage,
        rolling_active_accounts,
        time_to_first_purchase,
        weekly_growth_accounting,
        experiment_adjusted_lift,
        experiment_balance,
        experiment_readout,
        account_segments,
        churn_scores,
        product_recommendations,
        traffic_forecast,
        stream_account_spend,
        stream_checkout_payment_match,
        stream_delivery_monitor,
        stream_device_sessions,
        stream_error_alerts,
        stream_hourly_usage,
    )
}
