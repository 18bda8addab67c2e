"""JDBC connections and SQL dialects for relational databases."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.types import DataType, StringType, TimestampType

from quoteloom.session import is_local_mode

SETTING_PREFIX = "spark.quoteloom.jdbc."


class Dialect:
    """Column types and SQL clauses for MySQL 8."""

    column_types: Mapping[DataType, str] = {
        StringType(): "TEXT",
        TimestampType(): "DATETIME(6)",
    }
    # Key columns needed to match ids exactly, and the DDL for any other than `id`.
    key_columns: Sequence[str] = ("id",)
    key_definitions: Sequence[str] = ()
    spark_options: Mapping[str, str] = {"rewriteBatchedStatements": "true"}

    def column_type(self, data_type: DataType) -> str:
        return self.column_types.get(data_type, data_type.simpleString().upper())

    def bounded_text(self, column: str, max_length: int) -> str:
        """Return the SQL type for a text column of up to `max_length` code points with exact comparison."""
        return f"VARCHAR({max_length}) CHARACTER SET utf8mb4 COLLATE utf8mb4_0900_bin"

    def literal(self, text: str) -> str:
        return "'" + text.replace("\\", "\\\\").replace("'", "''") + "'"

    def row_at(self, offset: int) -> str:
        return f"LIMIT 1 OFFSET {offset}"

    def prepare(self, transaction: "Transaction") -> None:
        """Create any database objects that the column types depend on."""


class DerbyDialect(Dialect):
    """Dialect for Apache Derby, which ships with Spark.

    Derby ignores trailing spaces in string comparisons, so the key includes the id's length and predicate
    pushdown is disabled. It also measures length in UTF-16 code units, so columns allow two per
    character and enforce the limit with a CHECK constraint.
    """

    column_types = {StringType(): "CLOB"}
    key_columns = ("id", "id_length")
    key_definitions = ("id_length INT NOT NULL GENERATED ALWAYS AS (LENGTH(id))",)
    spark_options = {"pushDownPredicate": "false"}

    def bounded_text(self, column: str, max_length: int) -> str:
        return (
            f"VARCHAR({2 * max_length}) CHECK (code_points({column}) <= {max_length})"
        )

    def literal(self, text: str) -> str:
        return "'" + text.replace("'", "''") + "'"

    def row_at(self, offset: int) -> str:
        return f"OFFSET {offset} ROWS FETCH FIRST ROW ONLY"

    def prepare(self, transaction: "Transaction") -> None:
        if not transaction.value(
            "SELECT COUNT(*) FROM sys.sysaliases WHERE alias = 'CODE_POINTS'"
        ):
            transaction.execute(
                "CREATE FUNCTION code_points(text VARCHAR(32672)) RETURNS INT LANGUAGE JAVA PARAMETER STYLE JAVA"
                " DETERMINISTIC NO SQL RETURNS NULL ON NULL INPUT EXTERNAL NAME 'com.ibm.icu.text.UTF16.countCodePoint'"
            )


DIALECTS = {"mysql": Dialect(), "derby": DerbyDialect()}


class Transaction:
    """Executes SQL statements on a single open JDBC connection."""

    def __init__(self, connection: JavaObject):
        self._connection = connection
        self._statement = connection.createStatement()

    def execute(self, sql: str) -> None:
        self._statement.execute(sql)

    def value(self, sql: str) -> object:
        """Return the first column of the query's first row, or None if the result is empty."""
        result_set = self._statement.executeQuery(sql)
        return result_set.getObject(1) if result_set.next() else None

    def has_table(self, name: str) -> bool:
        metadata = self._connection.getMetaData()
        stored_name = name.upper() if metadata.storesUpperCaseIdentifiers() else name
        return metadata.getTables(
            self._connection.getCatalog(),
            self._connection.getSchema(),
            stored_name,
            None,
        ).next()


@dataclass(frozen=True)
class Database:
    """A JDBC URL with its connection `properties`, such as `user` and `password`.

    At most `connections` tasks read or write concurrently, so a large cluster cannot overload the database.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def configured(
        cls, spark: SparkSession, *, or_embedded: bool = False
    ) -> "Database":
        """Return the database configured by the session's `spark.quoteloom.jdbc.url`, `.user` and `.password`."""
        settings = {
            name: spark.conf.get(SETTING_PREFIX + name, None)
            for name in ("url", "user", "password")
        }
        provided_settings = {name: value for name, value in settings.items() if value}
        if "url" in provided_settings:
            return cls(spark, provided_settings.pop("url"), provided_settings)
        if or_embedded:
            return cls.embedded(spark)
        raise ValueError(f"set {SETTING_PREFIX}url to the database to use")

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Return a new in-memory Derby database in the driver JVM. Executors in other processes cannot access it."""
        if not is_local_mode(spark):
            raise ValueError(
                f"a cluster needs a database that its executors can reach; set {SETTING_PREFIX}url"
            )
        return cls(spark, f"jdbc:derby:memory:quoteloom-{uuid.uuid4().hex};create=true")

    @property
    def dialect(self) -> Dialect:
        subprotocol = self.url.removeprefix("jdbc:").partition(":")[0]
        if subprotocol not in DIALECTS:
            raise ValueError(
                f"unsupported database {subprotocol!r}; choose from {sorted(DIALECTS)}"
            )
        return DIALECTS[subprotocol]

    @property
    def spark_options(self) -> dict[str, str]:
        """The properties for Spark's JDBC reader and writer."""
        return {
            "batchsize": "10000",
            "fetchsize": "10000",
            **self.dialect.spark_options,
            **self.properties,
        }

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on success and rolls back on error."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield Transaction(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()
