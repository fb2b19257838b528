"""A feed is read whole, at once and as a stream, whether it landed as one file or as a folder of files (all rows are made up)."""

from collections import Counter

import pytest

from conformant.plans.feeds import RetailFeeds
from conformant.plans.retail import ENTITIES, SHOPS
from conformant.streaming.runner import run_to_end, start_batches
from conformant.streaming.sources import feed_stream
from tests.feeds_builder import clean_rows, land_feeds


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    files, folders = tmp_path_factory.mktemp("files"), tmp_path_factory.mktemp("folders")
    land_feeds(spark, clean_rows(), files, folders)
    return str(files), str(folders)


def test_folders_of_files_are_read_whole(spark, landed):
    for entity in ENTITIES:
        for shop in SHOPS:
            files, folders = (Counter(RetailFeeds(spark, base).raw(entity, shop).collect()) for base in landed)
            assert folders == files == Counter(clean_rows()[entity, shop.source])


def test_folders_of_files_are_streamed_whole(spark, landed, tmp_path):
    for base in landed:
        rows = []
        query = start_batches(feed_stream(spark, base, "orders_es"), lambda batch, _: rows.extend(batch.collect()), str(tmp_path / base[-9:].strip("/")))
        run_to_end(query)
        assert Counter(rows) == Counter(clean_rows()["orders", "ES"])
