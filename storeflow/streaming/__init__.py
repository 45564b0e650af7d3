"""Incremental jobs over data that keeps landing."""

from storeflow.streaming.payloads import start_order_payload_stream

__all__ = ["start_order_payload_stream"]
