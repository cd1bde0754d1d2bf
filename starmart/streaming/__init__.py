"""Structured Streaming jobs that keep reports current as inputs arrive.

The sales and funnel jobs read a stream of files, join it to static tables, aggregate with Spark's
state store, and publish updated groups through an idempotent sink; a
checkpoint folder lets them resume after a stop without double counting.
The static side is stored bucketed by the join key, so a micro-batch shuffles
only its own new rows, never the whole static table.  The jobs in
:mod:`starmart.streaming.deadlines` report orders that stay unpaid or undelivered.
"""

from starmart.streaming.lead_funnel import current_lead_funnel, start_lead_funnel_stream
from starmart.streaming.monthly_sales import current_monthly_sales, start_monthly_sales_stream

__all__ = [
    "current_lead_funnel",
    "current_monthly_sales",
    "start_lead_funnel_stream",
    "start_monthly_sales_stream",
]
