"""Landed feed rows -> typed rows, plus readers and sinks."""
