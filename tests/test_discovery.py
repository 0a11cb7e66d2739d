from gatelog.plans.discovery import plan_cleanup_actions, apply_actions_to_listing
from gatelog.sources.listing import read_listing
from gatelog.sources.sites import Site
from tests.rows import day, make_listing_row


def test_cleanup_is_idempotent(spark, tables):
    rows = [
        make_listing_row("local", "a"),
        make_listing_row("raw", "a"),
        make_listing_row("enriched", "part"),
    ]
    rows += [
        make_listing_row("raw", "not loaded", run_date=day(1)),
        make_listing_row("raw", "vpn", log_source="vpn"),
    ]
    listing_df = read_listing(spark, tables(file_listing=rows))
    sites = [Site("north", "B")]
    cleaned_df = apply_actions_to_listing(
        listing_df, plan_cleanup_actions(listing_df, sites)
    )
    remaining_paths = sorted(row.rel_path for row in cleaned_df.collect())
    assert remaining_paths == ["a.processed", "not loaded", "part", "vpn"]
    assert plan_cleanup_actions(cleaned_df, sites).isEmpty()
