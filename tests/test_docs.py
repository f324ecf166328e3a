"""Tests that the query guide stays in sync with the code."""

import re
from pathlib import Path

from shoptally.plans.catalog import discover_plans

QUERY_GUIDE_PATH = Path(__file__).parents[1] / "docs" / "queries.md"


def test_every_query_is_documented_under_its_module():
    documented_queries = {
        name: f"shoptally.plans.{section.partition(':')[0]}"
        for section in QUERY_GUIDE_PATH.read_text(encoding="utf-8").split("\n## ")
        for name in re.findall(r"^\| `(\w+)` \|", section, re.MULTILINE)
    }
    assert documented_queries == {
        name: plan.__module__ for name, plan in discover_plans().items()
    }
