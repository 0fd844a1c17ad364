"""Streaming jobs that incrementally update stored tables as rows arrive.

Files can arrive months late and must still be processed, so no job uses a watermark. Each job processes all available
data and then stops. When restarted with the same folder, it resumes from its checkpoint.
"""
