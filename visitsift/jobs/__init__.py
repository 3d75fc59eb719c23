"""End-to-end jobs. They take paths and topics, write their results to shared storage, and are safe to rerun."""
