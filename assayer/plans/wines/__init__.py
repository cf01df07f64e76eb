"""Jobs for the `wines` table of laboratory measurements and quality ratings."""
