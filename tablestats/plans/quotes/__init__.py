"""Jobs for daily stock prices and deposit rates across markets."""
