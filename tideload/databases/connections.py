"""Parse connection strings into JDBC URLs and connection properties."""

from __future__ import annotations

import re
from urllib.parse import parse_qsl, quote, unquote, urlsplit

from tideload.errors import InvalidJob

_KEY_VALUE_PATTERN = re.compile(r"(\w+)\s*=\s*(?:'((?:[^'\\]|\\.)*)'|(\S*))\s*")


def parse_jdbc_settings(database_type: str, conn: str) -> tuple[str, dict[str, str]]:
    """Parse a JDBC URL, `keyword=value` pairs for Postgres and Snowflake, or a `postgresql://` URI.

    Parsed credentials are returned as connection properties to keep them out of query plans and logs.
    """
    if conn.startswith("jdbc:"):
        return conn, {}
    if database_type == "postgres":
        settings = (
            _parse_uri_settings(conn)
            if re.match(r"postgres(ql)?://", conn)
            else _parse_keyword_settings(conn)
        )
        host = settings.pop("host", "localhost")
        port = settings.pop("port", 5432)
        dbname = settings.pop("dbname", "")
        return f"jdbc:postgresql://{host}:{port}/{quote(dbname)}", {
            "reWriteBatchedInserts": "true",
            **settings,
        }
    if database_type == "snowflake":
        settings = _parse_keyword_settings(conn)
        if "account" not in settings:
            raise InvalidJob("A snowflake conn needs account=...")
        if "database" in settings:
            settings["db"] = settings.pop("database")
        return (
            f"jdbc:snowflake://{settings.pop('account')}.snowflakecomputing.com/",
            settings,
        )
    raise InvalidJob("The conn of a database must begin with jdbc: or catalog:")


def _parse_keyword_settings(conn: str) -> dict[str, str]:
    if _KEY_VALUE_PATTERN.sub("", conn).strip():
        raise InvalidJob(
            "A conn must be a URL or keyword=value pairs, with single quotes for values with spaces"
        )
    return {
        key: unquoted or re.sub(r"\\(.)", r"\1", quoted)
        for key, quoted, unquoted in _KEY_VALUE_PATTERN.findall(conn)
    }


def _parse_uri_settings(conn: str) -> dict[str, str]:
    uri = urlsplit(conn)
    parts = dict(
        host=uri.hostname,
        port=uri.port,
        dbname=uri.path[1:],
        user=uri.username,
        password=uri.password,
    )
    return {key: unquote(str(value)) for key, value in parts.items() if value} | dict(
        parse_qsl(uri.query)
    )
