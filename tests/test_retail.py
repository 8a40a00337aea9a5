import pytest

from quarry.plans import retail as R
from tests.sqlcheck import assert_same

CASES = [
    (R.top_five_categories_per_year, R.TOP_FIVE_CATEGORIES_PER_YEAR_SQL),
    (R.seller_revenue_by_year, R.SELLER_REVENUE_BY_YEAR_SQL),
    (R.seller_revenue_2022, R.SELLER_REVENUE_2022_SQL),
    (R.supplier_growth_2020_2021, R.SUPPLIER_GROWTH_2020_2021_SQL),
    (R.lines_below_list_price, R.LINES_BELOW_LIST_PRICE_SQL),
    (R.top_ten_expensive_products, R.TOP_TEN_EXPENSIVE_PRODUCTS_SQL),
    (R.product_sales_totals, R.PRODUCT_SALES_TOTALS_SQL),
    (R.category_price_stats, R.CATEGORY_PRICE_STATS_SQL),
    (R.sales_by_state_and_status, R.SALES_BY_STATE_AND_STATUS_SQL),
    (R.distinct_shopper_seller_pairs, R.DISTINCT_SHOPPER_SELLER_PAIRS_SQL),
    (R.shopper_status_counts, R.SHOPPER_STATUS_COUNTS_SQL),
    (R.shopper_complete_rows, R.SHOPPER_COMPLETE_ROWS_SQL),
    (R.shoppers_missing_state, R.SHOPPERS_MISSING_STATE_SQL),
    (R.line_discount_fill_zero, R.LINE_DISCOUNT_FILL_ZERO_SQL),
    (R.shopper_text_forms, R.SHOPPER_TEXT_FORMS_SQL),
    (R.receipts_total_between, R.RECEIPTS_TOTAL_BETWEEN_SQL),
    (R.shopper_segment_filter, R.SHOPPER_SEGMENT_FILTER_SQL),
    (R.shopper_directory_order, R.SHOPPER_DIRECTORY_ORDER_SQL),
    (R.first_receipts_by_key, R.FIRST_RECEIPTS_BY_KEY_SQL),
    (R.line_amount_math, R.LINE_AMOUNT_MATH_SQL),
    (R.shopper_slice_by_label, R.SHOPPER_SLICE_BY_LABEL_SQL),
    (R.shopper_page_by_position, R.SHOPPER_PAGE_BY_POSITION_SQL),
    (R.receipt_date_parts, R.RECEIPT_DATE_PARTS_SQL),
    (R.receipts_day_ready, R.RECEIPTS_DAY_READY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), root, sql)


def test_lines_below_list_price_come_largest_gap_first(spark, sf):
    gaps = [r.diferenca for r in R.lines_below_list_price(spark, sf).collect()]
    assert len(gaps) > 100 and gaps == sorted(gaps, reverse=True)
