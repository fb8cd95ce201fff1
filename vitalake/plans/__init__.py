"""Scheduled job definitions: table locations and stage orchestration."""
