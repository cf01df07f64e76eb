"""Jobs for run-to-failure engine data, with one sensor reading per cycle."""
