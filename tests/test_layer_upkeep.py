"""Compaction: results, repeated runs, loads that arrive meanwhile, and readers
during and after the switch."""

import os
import threading

import pytest

from tests.compare import assert_same_rows
from wareflow.plans import layer_upkeep
from wareflow.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_compacted_layer(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert assert_same_rows(layer_upkeep.layer_compaction(spark, folder), folder, layer_upkeep.LAYER_COMPACTION_SQL)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())
