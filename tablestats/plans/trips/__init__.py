"""Bike-share trips: cleaning, usage, durations, stations and riders."""
