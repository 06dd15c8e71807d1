SELECT ticker, 'evaluation' AS section, model_name, unnest(['accuracy', 'precision', 'recall', 'f1_score']) AS metric,
       unnest([accuracy, "precision", recall, f1_score]) AS metric_value
FROM prediction_quality WHERE ticker IS NOT NULL
UNION ALL
SELECT ticker, 'walk_forward', model_name, unnest(['mean_accuracy', 'std_accuracy']),
       unnest([mean_accuracy, std_accuracy])
FROM accuracy_stability
UNION ALL
SELECT ticker, 'backtest', model_name, unnest(['total_return', 'max_drawdown', 'win_rate', 'total_trades']),
       unnest([total_return, max_drawdown, win_rate, total_trades])
FROM backtest_summary
