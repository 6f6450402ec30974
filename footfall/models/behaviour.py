"""Behavioural session measures that help distinguish humans from robots."""

from pyspark.sql import functions as F

from footfall.functions.fields import is_client_error, is_server_error
from footfall.functions.urls import is_page, is_static
from footfall.operators.sessions import Measure


def behaviour_measures() -> dict[str, Measure]:
    """Return measures that count the hits in each category."""
    request = F.col("request")
    conditions = {
        "pages": is_page("url"),
        "static_files": is_static("url"),
        "client_errors": is_client_error("elb_status_code"),
        "server_errors": is_server_error("elb_status_code"),
        "submissions": ~request.startswith("GET "),
        "with_query": request.contains("?"),
        "without_platform": ~F.col("ua").contains("("),
    }
    return {name: Measure.count_if(condition) for name, condition in conditions.items()}
