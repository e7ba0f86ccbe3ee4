"""Jobs for credit accounts, credit applications and external scorecard logs."""
