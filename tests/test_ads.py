from stallbook.defaults import AS_OF
from stallbook.plans.ads.campaigns import (
    ad_stats_daily,
    campaign_registry,
    campaign_request_batches,
)
from stallbook.sources import feeds
from tests.helpers import (
    as_integer,
    parse_date,
    read_valid_records,
    load_json,
    page,
    read_rejects,
    to_sorted_tuples,
)


def test_ad_stats_preserve_raw_payloads_of_active_campaigns(spark, data_dir):
    active_campaigns = {
        (source["account"], as_integer(record.get(id_field)))
        for feed, id_field in (
            (feeds.UNIFIED_CAMPAIGNS, "advertId"),
            (feeds.MANUAL_CAMPAIGNS, "id"),
        )
        for source, _, record in read_valid_records(data_dir, feed)
        if source["load_date"] == AS_OF and as_integer(record.get("status")) in (9, 11)
    }
    expected = [
        (
            source["page_id"],
            position,
            source["account"],
            source["period_start"],
            advert_id,
            record,
        )
        for source, position, record in read_valid_records(data_dir, feeds.AD_STATS)
        if (advert_id := as_integer(record.get("advertId"))) is not None
        and (source["account"], advert_id) in active_campaigns
        and source["period_start"] == parse_date("2026-01-27")
    ]
    assert expected
    assert [
        (*row[:-1], load_json(row[-1]))
        for row in to_sorted_tuples(ad_stats_daily(spark, data_dir))
    ] == expected


def test_invalid_pages_from_all_three_feeds_are_rejected(spark, inputs, tmp_path):
    feed_names = ("campaigns_unified", "campaigns_manual", "ad_stats")
    pages = [
        page(page_id, feed, "null", period_start="2026-01-27")
        for page_id, feed in enumerate(feed_names)
    ]
    assert ad_stats_daily(spark, inputs(api_pages=pages), tmp_path).count() == 0
    assert to_sorted_tuples(
        read_rejects(spark, tmp_path, "ad_pages"), "page_id", "feed"
    ) == list(enumerate(feed_names))


def test_request_batches_are_full_and_in_numeric_order(spark, spread_out, inputs):
    pages = [
        page(
            1,
            "campaigns_unified",
            [{"advertId": advert_id, "status": 9} for advert_id in range(150, 0, -1)],
        ),
        page(
            2,
            "campaigns_manual",
            {
                "adverts": [
                    {"id": advert_id, "status": 11} for advert_id in range(100, 202)
                ]
            },
        ),
    ]
    ids = [str(advert_id) for advert_id in range(1, 202)]
    expected = [
        ("A", n, len(ids[100 * n :][:100]), ",".join(ids[100 * n :][:100]))
        for n in range(3)
    ]
    assert (
        to_sorted_tuples(campaign_request_batches(spark, inputs(api_pages=pages)))
        == expected
    )


def test_campaign_registry_applies_filters_and_is_insert_only(spark, inputs, tmp_path):
    def make_campaign_inputs(nm_id):
        campaigns = [
            {"advertId": n, "status": 7, "type": 8 if n < 3 else 9, "nmId": nm_id}
            for n in (1, 2, 3)
        ]
        return inputs(api_pages=[page(1, "campaigns_unified", campaigns)])

    assert to_sorted_tuples(
        campaign_registry(
            spark,
            make_campaign_inputs(None),
            tmp_path,
            campaign_type=8,
            advert_ids=[1, 3],
        )
    ) == [(1, None, 8, "A")]
    assert to_sorted_tuples(
        campaign_registry(spark, make_campaign_inputs(5), tmp_path),
        "advert_id",
        "nm_id",
    ) == [(1, None), (2, 5), (3, 5)]
