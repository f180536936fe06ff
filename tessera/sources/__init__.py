"""Readers and writers: edge-list text, saved run files, camera exports, reading messages, the metric and graph stores, and topic sinks."""
