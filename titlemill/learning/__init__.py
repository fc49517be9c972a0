"""Models for imputing missing values, recommending related titles and forecasting catalogue additions."""
