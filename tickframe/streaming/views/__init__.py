"""Streaming materialized views. Like the serving tables, they stay exact with arbitrarily late data."""

from tickframe.streaming.views.base import LiveView
from tickframe.streaming.views.quoted_trades import QuotedTrades
from tickframe.streaming.views.silence import SilenceAlerts
from tickframe.streaming.views.windows import ImbalanceAlerts, SlidingVwap

VIEWS: dict[str, type[LiveView]] = {
    view.table.name: view
    for view in (
        SlidingVwap,
        QuotedTrades,
        SilenceAlerts,
        ImbalanceAlerts,
    )
}
