"""SQL answers over the lake's views equal those of the bulk operators."""

import pytest
from pyspark.sql import functions as F

from builders import request, requests_df
from slabstack.operators import serving
from slabstack.plans import jobs, queries, read_api
from slabstack.sources import lake as sinks
from slabstack.sources.lake import Lake
from slabstack.sources.schemas import CARD_MASTER


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_answers_equal_the_bulk_operators(spark, data_dir, folder):
    folder = str(data_dir / folder)
    got = {r.request_id: r for r in queries.answer_api_requests(spark, folder).collect()}
    status = {r.request_id: (r.route, r.status) for r in queries.api_request_validation(spark, folder).collect()}
    assert {i: r.status for i, r in got.items()} == {i: s for i, (_, s) in status.items()}

    def ranked(query):
        rows = {}
        for r in sorted(query(spark, folder).collect(), key=lambda r: (r.request_id, r.rank)):
            rows.setdefault(r.request_id, []).append(tuple(r)[2:])
        return rows
    searches, listings = ranked(queries.search_cards), ranked(queries.card_listings)
    details = {r.request_id: tuple(r)[1:] for r in queries.card_detail(spark, folder).collect()}
    assert searches and listings and details
    for i, (route, code) in status.items():
        answer = got[i]
        found = None if answer.search_results is None else [tuple(x) for x in answer.search_results]
        assert found == (searches.get(i, []) if (route, code) == ("search", 200) else None)
        assert tuple(answer)[3:7] == details.get(i, (None,) * 4)
        if (route, code) == ("card_listings", 200):
            rows = listings.get(i, [])
            assert [tuple(x) for x in answer.listings.listings] == rows
            assert answer.listings.ingestion_date == (rows[0][-1] if rows else None)
        else:
            assert answer.listings is None


def test_a_rename_changes_only_its_part_of_the_name_index(spark, tmp_lake):
    lake = Lake(tmp_lake)

    def store(*names):
        rows = [(f"c-{i}", name) for i, name in enumerate(names)]
        cards = spark.createDataFrame(rows, "card_id string, card_name string")
        others = [F.lit(None).cast(f.dataType).alias(f.name) for f in CARD_MASTER.schema if f.name not in cards.columns]
        sinks.overwrite_table(spark, cards.select("*", *others).select(*CARD_MASTER.columns), lake.path(CARD_MASTER))
        return jobs.update_name_index(spark, lake)

    def search(*terms):
        asked = requests_df(spark, [request(i, "search", q=term) for i, term in enumerate(terms)])
        return [[c.card_id for c in r.search_results] for r in read_api.answer_requests(spark, lake, asked).orderBy("request_id").collect()]

    everything = store("Drakon", "Old Wyvern", "Gryph 100%", "a\\b")
    assert search("RAK", "w_v", "0%", "\\b", "__", "%%%%%%%%%%", "drakonix") == [["c-0"], ["c-1"], ["c-2"], ["c-3"],
                                                                          ["c-0", "c-2", "c-1", "c-3"], ["c-0", "c-2", "c-1", "c-3"], []]
    few = store("Drakon", "Old Wyvern", "Gryph 100%", "a\\c")
    assert 0 < len(few) < len(everything)
    assert search("\\b", "\\c", "ak") == [[], ["c-3"], ["c-0"]]
    assert store("Drakon", "Old Wyvern", "Gryph 100%", "a\\c") == []
    store("Drakon")
    assert search("wyvern", "on") == [[], ["c-0"]]


def test_a_search_term_meets_only_names_with_its_rarest_part(spark):
    names = spark.range(300).selectExpr("concat('c-', id) AS card_id", "if(id = 0, 'anax', 'anan') AS card_name")
    serving.card_name_grams(names).createOrReplaceTempView("card_name_grams")
    terms = spark.createDataFrame([("anax",), ("zana",)], "pattern string")
    serving.pattern_grams(terms).createOrReplaceTempView("pattern_grams")
    found = spark.sql(f"WITH {read_api.CANDIDATES} SELECT * FROM candidates")
    assert [tuple(r) for r in found.collect()] == [("anax", "c-0")]
    assert found.rdd.getNumPartitions() >= read_api.SEARCH_TASKS
