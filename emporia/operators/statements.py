"""Independent DuckDB statements of what each query returns, used to test the Spark jobs.

Each ``<name>.sql`` file beside the operator modules is one SELECT over the raw tables
(registered as views ``raw_<entity>``) or over other statements named on its
``-- uses:`` line, which are inlined as common table expressions.
"""

from __future__ import annotations

from importlib import resources

# Table name -> statement file for the tables other statements build on.
TABLE_STATEMENTS = {
    "stg_customers": "clean_customers",
    "stg_orders": "clean_orders",
    "stg_order_items": "clean_order_items",
    "stg_products": "clean_products",
    "stg_reviews": "clean_reviews",
    "stg_sessions": "clean_sessions",
    "stg_events": "clean_events",
    "generated_customer_first_order": "customer_first_order",
    "facts_orders": "facts_orders",
    "facts_orders_product_match": "facts_orders_product_match",
    "facts_user_session": "facts_user_session",
    "dim_channels": "dim_channels",
    "dim_customers": "dim_customers",
    "dim_customers_product_match": "dim_customers_product_match",
    "dim_products": "dim_products",
    "dim_date": "dim_date",
}


STATEMENT_PACKAGES = ("emporia.operators", "emporia.plans", "emporia.sources")


def statement_text(name: str, packages: tuple[str, ...] = STATEMENT_PACKAGES) -> str:
    for package in packages:
        path = resources.files(package).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text()
    raise FileNotFoundError(f"no statement {name}.sql in {packages}")


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            return [t.strip() for t in line[len("-- uses:"):].split(",") if t.strip()]
    return []


def _collect(name: str, order: list[str], seen: set[str]) -> None:
    for table in _uses(statement_text(name)):
        if table not in seen:
            seen.add(table)
            _collect(TABLE_STATEMENTS[table], order, seen)
            order.append(table)


def duckdb_statement(name: str, packages: tuple[str, ...] = STATEMENT_PACKAGES) -> str:
    """The full DuckDB statement for ``name`` with its inputs inlined; ``packages`` are searched
    for the statement itself, the library's own for its inputs."""
    order: list[str] = []
    body = statement_text(name, packages)
    for table in _uses(body):
        if table not in order:
            _collect(TABLE_STATEMENTS[table], order, set(order))
            if table not in order:
                order.append(table)
    if not order:
        return body
    ctes = ",\n".join(f"{t} AS (\n{statement_text(TABLE_STATEMENTS[t])}\n)" for t in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
