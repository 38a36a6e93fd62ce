"""Batch and streaming analytics for taxi rides on a city grid."""
