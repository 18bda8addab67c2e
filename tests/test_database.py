"""Tests for the JDBC sink, with an embedded database fixture."""

import pytest

from quoteloom.schemas import MARKET_STATE
from quoteloom.sinks.database import SETTING_PREFIX, Database
from tests.builders import frame, history, prices, state
from tests.comparison import to_tuples
from tests.sessions import create_session


@pytest.fixture
def database(spark) -> Database:
    return Database.embedded(spark)


def test_reads_connection_settings_from_session_and_omits_password_from_repr(spark):
    # Dummy URL and credentials; no connection is opened.
    settings = {
        "url": "jdbc:mysql://db.invalid/market",
        "user": "nobody",
        "password": "not-a-secret",
    }
    database = Database.configured(
        create_session(spark, {SETTING_PREFIX + k: v for k, v in settings.items()})
    )
    assert {"url": database.url, **database.properties} == settings
    assert "not-a-secret" not in repr(database)
    assert database.dialect.literal("a\\'") == "'a\\\\'''"
