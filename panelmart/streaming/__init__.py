"""Structured Streaming jobs."""

from panelmart.streaming.panel_stream import panel_stream, release_of_files, run_panel_stream, start_panel_stream

__all__ = ["panel_stream", "release_of_files", "run_panel_stream", "start_panel_stream"]
